"""Small test corpora. All text in this directory is synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from nextshelf.sources.tables import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ba ko ri mu ten sal dor vi ne lum pa sti gor el fan ou é zy".split()
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key member root count pos col line lines place id hash size bucket unit block tile variant "
    "host cell found tokens kept score n_tokens n_words component_id probability removed "
    "_salt _match _fields _id _hash _place _cell _found _text_hash _host __match"
).split()


def generate_text(seed, n_words, syllables=SYLLABLES, stop_words=("the", "of", "and")):
    """Generate random words that are nearly unique to the seed, interspersed with stop words."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(stop_words) if i % 5 == 2 else "".join(rng.choices(syllables, k=3))
        for i in range(n_words)
    )


def make_near_duplicate(text, seed, n_edits=1):
    """Return a near-duplicate of ``text`` with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows():
    """Return ``(doc_id, text)`` rows with nulls, blanks, duplicates, ties, special characters and long text."""
    shared_text = generate_text("shared", 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, "ONE"),
        (6, shared_text),
        (6, shared_text),
        (6, generate_text("same id", 60) + "\n" + shared_text),
        (None, shared_text),
        (None, None),
        (None, generate_text("no id", 70)),
        (-(2**63), "lowest id " + shared_text[:120]),
        (2**63 - 1, shared_text + " highest id"),
        (7, "nul\x00byte nbsp   İstanbul ΟΔΟΣ é ﬁ 東京 🙂🙂 ▁mark \x85 \x1c"),
        (8, "a" * 5_000),
        (9, "a" * 3_000 + " la" * 2_000),
        (10, "\n".join(generate_text(f"long {i}", 300) for i in range(100))),
        (11, "<|endoftext|>x<|startoftext|> <s> </s> <unk> it's  2024\r\n\r\n"),
        (12, "12 345 ... !!!"),
    ]


def create_documents_df(spark, rows, partitions=3):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    columns = ("doc_id", "text", "lang", "source")
    df = create_small_df(
        spark, [dict(zip(columns, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return df.repartition(partitions)


def with_conflicting_columns(df):
    """Add columns whose names could collide with an operator's columns or require quoting."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def assert_extra_columns_preserved(rows, overwritten_columns):
    for row in rows:
        assert {
            name for name in [*CONFLICTING_COLUMNS, "odd.name"] if row[name] != "extra"
        } == set(overwritten_columns)


def row_multiset(rows, *columns):
    """Project collected rows onto ``columns`` and return a multiset of tuples."""
    return Counter(tuple(row[column] for column in columns) for row in rows)


def brute_force_components(n_nodes, has_edge):
    """Label each node with the smallest index in its connected component by checking all pairs."""
    labels = list(range(n_nodes))
    for b in range(n_nodes):
        for a in range(b):
            if labels[a] != labels[b] and has_edge(a, b):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return labels
