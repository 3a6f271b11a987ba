"""Small test corpora. All texts, including the low-quality ones, are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """block bucket component data doc_ids fold group keep kept key length level model
    n name offset origin piece place range row sequence_id shard size slot spans""".split()

_SYLLABLES = ["ba", "ko", "mi", "ré", "tu", "ñe", "so", "li"]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def build_shingle_set(text, width=5):
    words = split_words(lowercase_ascii(text))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


class TextGenerator(random.Random):
    """Generate prose-like text and randomly edited copies of it."""

    def words(self, count):
        sizes = self.choices([1, 2, 3, 4], [4, 3, 2, 1], k=count)
        return [
            "".join(self.choices(_SYLLABLES, range(8, 0, -1), k=size)) for size in sizes
        ]

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, text, num_edits):
        words = text.split(" ")
        for _ in range(num_edits):
            position = self.randrange(len(words))
            words[position : position + self.randrange(2)] = self.words(
                self.randrange(2)
            )
        return " ".join(words)


def generate_edge_case_documents(seed=3):
    """Generate rows with exact duplicates, near duplicates, shared passages and edge-case values."""
    generator = TextGenerator(seed)
    passage = generator.text(150)
    original = generator.text(160)
    long_text = generator.text(30_000)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "two words",
        "É",
        "é",
        "a\xa0b\x1cc\x00d",
    ]
    texts += [
        long_text,
        long_text + " more",
        generator.edited(long_text, 40),
        "ab " * 700,
        "z" * 900,
    ]
    texts += [original, original.upper(), original.title(), f"  {original}\n"] + [
        original
    ] * 250
    texts += [
        generator.edited(original, generator.randrange(1, 14)) for _ in range(120)
    ]
    for _ in range(60):
        shared_passage = " ".join(
            passage.split(" ")[generator.randrange(40) : generator.randrange(40, 151)]
        )
        padding = [generator.text(generator.randrange(30)) for _ in range(2)]
        texts.append(f"{padding[0]}\n{shared_passage}\t{padding[1]}")
    chained_text = generator.text(100)
    for _ in range(25):
        texts += [
            chained_text := generator.edited(chained_text, 2),
            generator.text(generator.randrange(1, 200)),
        ]
    generator.shuffle(texts)
    ids = [-(2**63), 2**63 - 1, *generator.sample(range(-500, 5000), len(texts) - 2)]
    rows = [
        (doc_id, text, generator.choice(["xx", "xx", None]))
        for doc_id, text in zip(ids, texts)
    ]
    duplicate_id_rows = [(9000, passage, "xx"), (9000, "zz", "xx"), (9000, None, None)]
    return [
        *rows,
        *rows[:5],
        *duplicate_id_rows,
        (None, original, "xx"),
        (None, None, None),
    ]


def texts_by_id(rows):
    """Map IDs to texts in ID order, handling nulls and duplicate IDs as the operators do."""
    texts = sorted(
        (doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None
    )
    return dict(texts)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.create_map(F.lit(1), F.lit(2)) for name in CONFLICTING_COLUMN_NAMES}
    )


def create_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(
        spark,
        [(doc_id, text, "xx") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
