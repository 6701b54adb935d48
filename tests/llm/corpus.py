"""Helpers for building small synthetic corpora. All text, insults and credentials are fake test data."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from rowsieve.plans.shaping import create_small_df

SYLLABLES = {
    "north": "ka ki ku ta ti tu sa si su na ni nu".split(),
    "south": "bo be ble gor dre fle vo zé mè rou chan lé".split(),
    "east": "да ли мо ру се ты на ко ве жи".split(),
}
INSULTS = ("grobnik", "splurg", "wazzock")
FAKE_SECRET_TOKEN = "4f9d2c71be08a3561dc4e7f0925b8a6c3e1d7f40"


class TextGenerator:
    def __init__(self, seed=0):
        self.random = random.Random(seed)

    def words(self, n, language="north"):
        return [
            "".join(
                self.random.choices(SYLLABLES[language], k=self.random.randint(2, 4))
            )
            for _ in range(n)
        ]

    def prose(self, n, language="north"):
        words = self.words(n, language)
        return " ".join(
            " ".join(words[start : start + 9]).capitalize() + "."
            for start in range(0, n, 9)
        )

    def edited(self, text, n_edits):
        """Return the text after ``n_edits`` random word substitutions, insertions or deletions."""
        words = text.split()
        for _ in range(n_edits):
            pos, (n_deleted, n_inserted) = self.random.randrange(
                len(words)
            ), self.random.choice([(1, 1), (0, 1), (1, 0)])
            words[pos : pos + n_deleted] = self.words(n_inserted)
        return " ".join(words)

    def insulting(self, text):
        words = text.split()
        words.insert(self.random.randrange(len(words)), self.random.choice(INSULTS))
        return " ".join(words)


def make_texts_df(spark, texts):
    """Create a ``(doc_id, text)`` DataFrame. IDs are the keys if ``texts`` is a dict, otherwise 0, 1, ..."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_small_df(spark, list(rows), "doc_id bigint, text string")


def collect_by_id(df):
    """Collect the rows as dicts, keyed by the first column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[df.columns[0]]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def write_corpus(data_dir, texts, labels=(), benchmark_items=(), pages=(), **extra):
    """Write the jobs' input tables as Parquet and return their directory.

    ``texts`` holds ``(doc_id, text, lang, source)`` rows. ``extra`` adds constant columns to documents and pages.
    """
    int64 = pa.int64()
    string = pa.string()
    int32 = pa.int32()
    tables = {
        "documents": (
            [(*row, row[1] and len(row[1]) or 0, *extra.values()) for row in texts],
            {
                "doc_id": int64,
                "text": string,
                "lang": string,
                "source": string,
                "n_chars": int64,
            },
        ),
        "labels": (labels, {"doc_id": int64, "quality": int32, "toxic": int32}),
        "benchmark": (benchmark_items, {"item_id": int64, "text": string}),
        "pages": (
            [(*row, *extra.values()) for row in pages],
            {"page_id": int64, "url": string, "html": string},
        ),
    }
    for name, (rows, types) in tables.items():
        schema = pa.schema(
            types
            | dict.fromkeys(extra if name in ("documents", "pages") else (), string)
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
