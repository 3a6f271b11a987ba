"""Plain Python versions of the jobs that SQL cannot state."""

import csv
import io
import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from statistics import median_low

from trackfeed.feeds.exports import EXPORT_COLUMNS, PUBLISHED_COLUMNS
from trackfeed.schemas import PREDICTION_JSON

INVALID_JSON = object()
TIME_FIELDS = ("expectedArrival", "timestamp", "timeToLive")


def split_csv(text):
    """A file's header, or None, and its other records."""
    lines = io.StringIO(text.removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(lines) if record] or [None]
    return header, records


def csv_records(files):
    for file in files:
        header, records = split_csv(file["csv_text"])
        for number, record in enumerate(records, 1):
            fields = dict(zip(header, record))
            values = [fields.get(name) or None for name in EXPORT_COLUMNS]
            surplus = len(record) - len(header)
            shape = "ok" if surplus == 0 else "long" if surplus > 0 else "short"
            yield file["file_id"], number, *values, shape


def header_checks(files):
    for file in files:
        header, _ = split_csv(file["csv_text"])
        missing = [name for name in EXPORT_COLUMNS if name not in (header or [])]
        extra = [name for name in header or [] if name not in EXPORT_COLUMNS]
        findings = {
            "empty": header is None,
            "missing": missing,
            "extra": extra,
            "reordered": header != list(EXPORT_COLUMNS),
            "ok": True,
        }
        verdict = next(name for name, applies in findings.items() if applies)
        yield file["file_id"], verdict, ",".join(missing), ",".join(extra)


def published_csv_records(files):
    for file in files:
        header, records = split_csv(file["csv_text"])
        if set(PUBLISHED_COLUMNS) <= set(header or []):
            for fields in (dict(zip(header, record)) for record in records):
                if fields.get("Record_id"):
                    yield file["file_id"], *(
                        fields.get(name) for name in PUBLISHED_COLUMNS
                    )


def file_log(files):
    originals = {}
    for file in sorted(files, key=lambda file: (file["landed_at"], file["file_id"])):
        original = originals.setdefault(file["csv_text"], file["file_id"])
        if original == file["file_id"]:
            yield original, None, len(split_csv(file["csv_text"])[1])
        else:
            yield file["file_id"], original, 0


def parse_json(text):
    def refuse(word):
        raise ValueError(word)

    try:
        return json.loads(text or "", parse_constant=refuse)
    except ValueError:
        return INVALID_JSON


def parse_json_objects(body):
    """The objects of a usable body, or None."""
    value = parse_json(body)
    is_usable = isinstance(value, list) and all(
        isinstance(item, dict) for item in value
    )
    return value if is_usable else None


def sent_fields(prediction):
    fields = {}
    for name in PREDICTION_JSON.names:
        value = prediction.get(name)
        if name == "timeToStation":
            fields[name] = (
                value if type(value) is int and -(2**63) <= value < 2**63 else None
            )
        else:
            fields[name] = None if value is None else str(value)
    return fields


def parse_utc_time(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z", text or "", re.A
    ):
        return None
    try:
        return datetime.fromisoformat(text[:-1])
    except ValueError:
        return None


def typed_fields(prediction):
    fields = sent_fields(prediction).items()
    return [
        parse_utc_time(value) if name in TIME_FIELDS else value
        for name, value in fields
    ]


def poll_predictions(polls):
    for poll in polls:
        for number, prediction in enumerate(parse_json_objects(poll["body"]) or [], 1):
            yield poll["poll_id"], number, poll["polled_at"], *typed_fields(prediction)


def poll_messages(polls):
    for poll in polls:
        for fields in map(sent_fields, parse_json_objects(poll["body"]) or []):
            given = {name: value for name, value in fields.items() if value is not None}
            value = json.dumps(given, separators=(",", ":"), ensure_ascii=False)
            value = re.sub(
                r"\\\\|(?<=\\u)00[01][a-f]", lambda escape: escape[0].upper(), value
            )
            yield poll["poll_id"], fields["id"], value


def poll_verdicts(polls):
    for poll in polls:
        body, predictions = poll["body"], parse_json_objects(poll["body"])
        ids = [sent_fields(prediction)["id"] for prediction in predictions or []]
        given = [value for value in ids if value is not None]
        findings = {
            "no_body": not (body or "").strip(" \t\r\n"),
            "not_json": parse_json(body) is INVALID_JSON,
            "wrong_shape": predictions is None,
            "empty": not predictions,
            "ok": True,
        }
        verdict = next(name for name, applies in findings.items() if applies)
        yield poll["poll_id"], verdict, len(ids), ids.count(None), len(given) - len(
            set(given)
        )


def field_types(polls):
    kinds = {
        int: "bigint",
        float: "double",
        bool: "boolean",
        list: "array",
        dict: "struct",
    }
    seen = defaultdict(list)
    for poll in polls:
        for prediction in parse_json_objects(poll["body"]) or []:
            for name, value in prediction.items():
                seen[name].append((poll["polled_at"], value))
    for name, sightings in seen.items():
        times, values = zip(*sightings)
        found = {
            kinds.get(type(value), "string") for value in values if value is not None
        }
        found = {"double"} if found == {"bigint", "double"} else found
        kind = found.pop() if len(found) == 1 else "string"
        yield name, kind, len(values), sum(value is None for value in values), min(
            times
        )


def sort_polls(polls):
    return sorted(polls, key=lambda poll: (poll["polled_at"], poll["poll_id"]))


def snapshot_changes(polls):
    previous = defaultdict(dict)
    for poll in sort_polls(polls):
        if (predictions := parse_json_objects(poll["body"])) is None:
            continue
        calls = [(f["id"], f["expectedArrival"]) for f in map(sent_fields, predictions)]
        new = dict(sorted(calls, key=lambda call: (call[1] is not None, call[1] or "")))
        new.pop(None, None)
        old, previous[poll["run_id"]] = previous[poll["run_id"]], new
        for call in old.keys() | new.keys():
            change = (
                "added"
                if call not in old
                else "removed" if call not in new else "moved"
            )
            if change != "moved" or old[call] != new[call]:
                yield poll["poll_id"], call, change, old.get(call), new.get(call)


def outages(polls, seconds=30):
    last_usable, failed = {}, Counter()
    for poll in sort_polls(polls):
        run, time = poll["run_id"], poll["polled_at"]
        if parse_json_objects(poll["body"]) is None:
            failed[run] += 1
            continue
        if (
            run in last_usable
            and (gap := (time - last_usable[run]).total_seconds()) > seconds
        ):
            yield run, last_usable[run], time, gap, failed[run]
        last_usable[run], failed[run] = time, 0


def decoded_messages(messages):
    for message in {(m["shard_id"], m["msg_offset"]): m for m in messages}.values():
        if isinstance(value := parse_json(message["msg_value"]), dict):
            position = message["shard_id"], message["msg_offset"]
            yield *position, message["msg_key"], *typed_fields(value)


def connected_components(nodes, edges):
    """Each node's least connected node."""
    label = {node: node for node in nodes}
    while changed := [(a, b) for a, b in edges if label[a] != label[b]]:
        for a, b in changed:
            label[a] = label[b] = min(label[a], label[b])
    return label


def resend_groups(id_and_report_rows):
    first_id = {}
    edges = [
        (row[0], first_id.setdefault(row[1:], row[0])) for row in id_and_report_rows
    ]
    label = connected_components({node for node, _ in edges}, edges)
    sizes = Counter(label.values())
    return [(node, group, sizes[group]) for node, group in label.items()]


def shortest_path_costs(links, origin):
    """Each reachable node's (cost, hops) over (source, target, cost) links."""
    best, improved = {origin: (0, 0)}, True
    while improved:
        improved = False
        for source, target, cost in links:
            offer = source in best and (best[source][0] + cost, best[source][1] + 1)
            if offer and (target not in best or offer < best[target]):
                best[target], improved = offer, True
    return best


def travel_times(arrivals):
    needed = (
        "line_name",
        "vehicle_id",
        "predicted_at",
        "station_name",
        "expected_arrival",
    )
    rows = [
        row
        for row in ([a[name] for name in needed] for a in arrivals)
        if None not in row
    ]
    snapshots = defaultdict(dict)
    rides = defaultdict(list)
    for *snapshot, station, due in sorted(rows, key=lambda row: (row[4], row[3])):
        snapshots[tuple(snapshot)].setdefault(station, due)
    for stops in snapshots.values():
        for source, target in pairwise(stops):
            rides[source, target].append(
                (stops[target] - stops[source]) // timedelta(seconds=1)
            )
    links = [(*link, median_low(seconds)) for link, seconds in rides.items()]
    for origin, _ in Counter(sorted(row[3] for row in rows)).most_common(1):
        for station, (seconds, hops) in shortest_path_costs(links, origin).items():
            yield origin, station, seconds, hops
