"""Unit tests for the operators, including the code paths used for large inputs."""

import hashlib
import random
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    NOON,
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_tuples,
)
from trackfeed.functions.shards import shard_of
from trackfeed.functions.text import null_if_token, unquoted, whole_number
from trackfeed.functions.times import (
    parse_loose_time,
    parse_report_time,
    parse_utc_time,
)
from trackfeed.operators import (
    cleaning,
    dedup,
    graphs,
    ids,
    joins,
    narrowing,
    sequences,
    sets,
)
from trackfeed.operators.conform import SchemaMismatch, conform_to_schema
from trackfeed.operators.messages import to_messages
from trackfeed.schemas import INT, LONG, STRING, build_schema

PAIR_SCHEMA = "n bigint, text string"

EXPRESSION_CASES = {
    unquoted: {
        "'\"abc'\"": "abc",
        "it's": "it's",
        '""': "",
        '"a"\n': 'a"\n',
        None: None,
    },
    null_if_token: {"N/A": None, "NaN": None, "n/a": "n/a", "N/A ": "N/A ", "": ""},
    whole_number: {"007": 7, "1234567890": None, "-3": None, "5\n": None, "٥": None},
    parse_report_time: {
        "09/03/2025 02:30": datetime(2025, 3, 9, 2, 30),
        **dict.fromkeys(
            ["1/2/2025 9:05", "29/02/2025 10:00", "01/01/2025 24:00", "N/A", None]
        ),
    },
    parse_loose_time: {
        " 1/2/2025 9:05": datetime(2025, 2, 1, 9, 5),
        "2025-02-01 09:05:07": datetime(2025, 2, 1, 9, 5, 7),
        **dict.fromkeys(
            ["01/02/2025", "01/02/2025 25:40", "1/2/25 9:05", "2025-02-01 09:05Z"]
        ),
    },
    parse_utc_time: {
        "2025-02-01T09:05:07.1234569Z": datetime(2025, 2, 1, 9, 5, 7, 123456),
        **dict.fromkeys(["2025-02-01T09:05:07", "2025-02-01T09:05:07+01:00", ""]),
    },
}


@pytest.mark.parametrize(
    "expression", EXPRESSION_CASES, ids=lambda function: function.__name__
)
def test_text_expressions(spark, expression):
    cases = EXPRESSION_CASES[expression]
    df = create_df(spark, [(text,) for text in cases], "text string")
    assert dict(collect_tuples(df.select("text", expression("text")))) == cases


@pytest.mark.parametrize("shards", [1, 7, 2**31 - 1])
def test_shards_split_hash_range_evenly(spark, shards):
    keys = [str(number) for number in range(200)] + ["", "é"]
    shards_df = create_df(spark, [(key,) for key in keys], "key string").select(
        shard_of("key", shards)
    )
    digests = (int(hashlib.md5(key.encode()).hexdigest(), 16) for key in keys)
    assert collect_tuples(shards_df) == [
        (digest * shards >> 128,) for digest in digests
    ]


def test_conform_resolves_by_name_and_reports_missing_columns(spark):
    df = create_df(spark, [("x", "7", 1)], "B string, a string, extra int")
    assert collect_tuples(conform_to_schema(df, build_schema(a=INT, b=STRING))) == [
        (7, "x")
    ]
    with pytest.raises(SchemaMismatch, match="c, d"):
        conform_to_schema(df, build_schema(a=INT, c=STRING, d=LONG))


def test_drop_matching_values_drops_exact_matches_from_list_or_dataframe(spark):
    df = create_df(
        spark, list(enumerate(["id int", "id int ", "ID INT", None])), PAIR_SCHEMA
    )
    for denylist in (
        ["id int"],
        create_df(spark, [("id int",), (None,)], "junk string"),
    ):
        assert_same_rows(
            cleaning.drop_matching_values(df, "text", denylist), collect_tuples(df)[1:]
        )


def test_set_operations_differ_in_null_and_duplicate_handling(spark):
    source_df = create_df(
        spark, [(1, None)] * 2 + [(2, "b")] * 2 + [(3, "c")], PAIR_SCHEMA
    )
    target_df = create_df(spark, [(1, None), (3, "c")], PAIR_SCHEMA).select("text", "n")
    keys = source_df.columns
    assert_same_rows(sets.find_new_rows(source_df, target_df, keys), [(2, "b")] * 2)
    assert_same_rows(
        sets.find_new_rows(source_df, target_df, keys, False), [(1, None), (2, "b")] * 2
    )
    assert_same_rows(sets.except_distinct(source_df, target_df), [(2, "b")])
    assert_same_rows(
        sets.except_all(source_df, target_df), [(1, None, False), *[(2, "b", True)] * 2]
    )


def test_to_messages_omits_nulls_unless_keep_nulls_is_set(spark):
    df = create_df(spark, [(1, None)], PAIR_SCHEMA)
    assert collect_tuples(to_messages(df, "n")) == [("1", '{"n":1}')]
    assert collect_tuples(to_messages(df, "n", keep_nulls=True)) == [
        ("1", '{"n":1,"text":null}')
    ]


def test_lookup_add_defaults_to_zero_for_unmatched_keys(spark):
    df = create_df(spark, [(10, "A"), (20, "B"), (5, "Z"), (6, None)], PAIR_SCHEMA)
    lookup_df = create_df(spark, [("A", 1), ("B", 2)], "text string, amount bigint")
    result_df = joins.lookup_add(df, lookup_df, "text", "n", "amount", "total")
    assert_same_rows(result_df.select("total"), [(11,), (22,), (5,), (6,)])


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = dedup.repeat_rows(
        create_df(spark, [(1001, "hot"), (2, "cold"), (0, "x")], PAIR_SCHEMA), "n", 10
    )
    assert_same_rows(repeated_df, [("hot",)] * 1001 + [("cold",)] * 2)
    assert (
        max(
            size
            for _, size in collect_tuples(
                repeated_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 300
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_ordered_ids_are_independent_of_partitioning(spark, partitions):
    df = spark.range(5000).repartition(partitions)
    numbered_df = ids.assign_ids(df, "number", 2**40, ["id"])
    assert_same_rows(numbered_df, [(2**40 + 1 + value, value) for value in range(5000)])


def test_high_water_mark_is_independent_of_known_id(spark):
    assert [
        ids.high_water_mark(spark.range(10), "id", known_id)
        for known_id in (None, 3, 99)
    ] == [9] * 3
    assert ids.high_water_mark(spark.range(0), "id", 5) == 0


def test_unordered_ids_skip_empty_partitions(spark):
    df = spark.range(0, 100, 1, 10).filter("id BETWEEN 15 AND 24 OR id >= 90")
    assert sorted(
        row_id for row_id, _ in collect_tuples(ids.assign_ids(df, "n"))
    ) == list(range(1, 21))


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how, nulls_match):
    hot_keys = ["matched", "unmatched", None]
    left_df = create_df(
        spark, list(enumerate(hot_keys * 3000 + ["cold", "lone"])), PAIR_SCHEMA
    )
    right_rows = [("matched", 1), ("matched", 2), (None, 3), ("cold", 4), ("unused", 5)]
    join_args = (
        left_df,
        create_df(spark, right_rows, "text string, value int"),
        ["text"],
        how,
        nulls_match,
    )
    salted_df = joins.salted_join(*join_args)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, joins.join_on(*join_args))


def test_prefilter_by_keys_applies_only_to_small_batches(spark):
    target_df = create_df(spark, [(1, "a"), (2, None), (3, "c")], PAIR_SCHEMA)
    batch_df = create_df(spark, [(9, "a"), (9, None)], PAIR_SCHEMA)
    assert_same_rows(
        narrowing.prefilter_by_keys(target_df, batch_df, ["text"]),
        [(1, "a"), (2, None)],
    )
    unfiltered_df = narrowing.prefilter_by_keys(
        target_df, batch_df, ["text"], max_bytes=10
    )
    assert (
        "Broadcast" not in get_physical_plan(unfiltered_df)
        and unfiltered_df.count() == 3
    )


def test_prefilter_by_keys_uses_semi_join_for_large_key_sets(spark):
    filtered_df = narrowing.prefilter_by_keys(
        spark.range(9000), spark.range(8000, 12_000), ["id"]
    )
    assert "LeftSemi" in get_physical_plan(filtered_df)
    assert_same_rows(filtered_df, [(number,) for number in range(8000, 9000)])


def test_asof_join_matches_across_empty_time_buckets(spark):
    def at_minute(minutes):
        return NOON + timedelta(minutes=minutes)

    timeline_rows = [
        ("a", at_minute(0), 1),
        ("a", at_minute(30), 2),
        ("b", at_minute(-5), 3),
    ]
    timeline_df = create_df(
        spark, timeline_rows, "key string, since timestamp_ntz, value int"
    )
    left_rows = [
        *(("a", at_minute(minutes)) for minutes in (-1, 0, 29, 9999)),
        ("a", None),
        (None, at_minute(5)),
    ]
    left_df = create_df(spark, left_rows, "key string, time timestamp_ntz")
    joined_df = joins.asof_join(left_df, timeline_df, "key", "time", "since").drop(
        "since"
    )
    expected_values = [None, 1, 1, 2, None, None]
    assert_same_rows(
        joined_df, [(*row, value) for row, value in zip(left_rows, expected_values)]
    )


def test_with_previous_forward_fills_across_buckets(spark):
    df = create_df(
        spark, [(1, "a"), (2, None), (15, None), (31, "b"), (32, "c")], PAIR_SCHEMA
    )
    keyed_df = df.withColumn("key", F.lit(0))
    result_df = sequences.with_previous(
        keyed_df, ["key"], ["n"], F.col("text"), F.expr("n div 10")
    )
    expected = [(1, None), (2, "a"), (15, "a"), (31, "a"), (32, "b")]
    assert_same_rows(result_df.select("n", "previous"), expected)


def test_find_id_gaps_handles_full_bigint_range(spark):
    used_ids = [-(2**63), -1, 0, 2**16 - 1, 2**16, 2**16 + 2, 2**63 - 1]
    gaps_df = sequences.find_id_gaps(
        create_df(spark, [(n,) for n in used_ids], "id bigint"), "id"
    )
    assert_same_rows(
        gaps_df,
        [(low + 1, high - 1) for low, high in pairwise(used_ids) if high > low + 1],
    )


def test_connected_components_handles_long_chain_across_blocks(spark):
    nodes = random.Random(1).sample(range(-500, 500), 90)
    edges = [*pairwise(nodes[:60]), *((nodes[60], node) for node in nodes[60:])]
    roots_df = graphs.connected_components(
        create_df(spark, edges, "a bigint, b bigint"), block_edges=8
    )
    expected = brute_force.connected_components(nodes, edges)
    assert_same_rows(
        roots_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_shortest_paths_across_several_blocks(spark):
    randrange = random.Random(2).randrange
    edges = [(str(randrange(12)), str(randrange(12)), randrange(4)) for _ in range(40)]
    paths_df = graphs.shortest_paths(
        create_df(spark, edges, "source string, target string, cost bigint"),
        create_df(spark, [("0",)], "node string"),
        block_edges=15,
    )
    expected = brute_force.shortest_path_costs(edges, "0")
    assert len(expected) > 8
    assert_same_rows(
        paths_df, [(node, *shortest) for node, shortest in expected.items()]
    )
