"""Token counts of the sections of a document, from one encoding of the whole document.

Counting a section's tokens by encoding it alone gives figures that don't add
up to the document's, because tokens form across section borders. Here each
document is encoded once, and its token spans are joined to the section spans
by position. An explicit rule says where a token that crosses a border counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.encoding import Encoder, read_definition
from quarry.session import table_path

#: Where a token counts that covers parts of several sections.
RULES = ("first", "last", "split")
SCHEMA = "doc_id bigint, section int, name string, start bigint, end bigint, n_tokens double, doc_tokens bigint"


def line_spans(text: str) -> list[tuple[str | None, int, int]]:
    """Each line of the text with its line break, as (no name, start, end) in characters."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    ends[-1] -= 1
    return [(None, int(a), int(b)) for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def count_in_spans(sizes: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens in each span [start, end) of bytes, for tokens of these byte sizes in a row.

    "first" counts a token where its first byte lies, "last" where its last
    byte lies, "split" shares it out by bytes.
    """
    edges = np.concatenate(([0], np.cumsum(sizes)))
    if rule == "split":
        before = lambda x: np.interp(x, edges, np.arange(len(edges), dtype=float))
    elif rule == "first":
        before = lambda x: np.searchsorted(edges[:-1], x, side="left").astype(float)
    else:
        before = lambda x: np.searchsorted(edges[1:], x, side="right").astype(float)
    return before(ends) - before(starts)


def byte_positions(text: str, characters: np.ndarray) -> np.ndarray:
    """Byte offsets in UTF-8 of these character offsets."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    if len(data) == len(text):
        return characters
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[characters]


def section_token_counts(docs: DataFrame, definition: str, rule: str = "first",
                         id_col: str = "doc_id", text_col: str = "text",
                         spans_col: str | None = None) -> DataFrame:
    """One row per document and section: its place, name and number of tokens.

    ``spans_col`` holds the sections as array<struct<name, start, end>>, in
    characters of the text, end excluded; spans outside the text are cut to
    it, and sections may overlap. Without it, each line is a section together
    with its line break, so the sections' counts add up to ``doc_tokens``.

    A null text counts as empty. An empty text has one empty line with no
    tokens. A null or empty list of spans gives no rows. Repeated documents
    give repeated rows. Other columns are not read.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition)
        for batch in batches:
            rows: list[list] = [[] for _ in range(7)]
            for k, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                if spans_col:
                    given = batch.column(2)[k].as_py() or []
                    spans = [(x["name"], *(min(max(x[e] or 0, 0), len(text)) for e in ("start", "end")))
                             for x in given if x]
                else:
                    spans = line_spans(text)
                if not spans:
                    continue
                places = np.array([x[1:] for x in spans], dtype=np.int64)
                places[:, 1] = places.max(axis=1)
                ids = np.frombuffer(encoder.encode(text), dtype="<u4")
                at = byte_positions(text, places)
                counts = count_in_spans(encoder.sizes[ids], at[:, 0], at[:, 1], rule)
                for column, values in zip(rows, (
                        np.full(len(spans), k), np.arange(len(spans)), [x[0] for x in spans], places[:, 0],
                        places[:, 1], counts, np.full(len(spans), len(ids))), strict=True):
                    column.append(values)
            if rows[0]:
                texts, section, name, *rest = rows
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.concatenate(texts))),
                    pa.array(np.concatenate(section).astype(np.int32)),
                    pa.array([x for names in name for x in names], type=pa.string()),
                    *(pa.array(np.concatenate(x)) for x in rest)],
                    names=["doc_id", "section", "name", "start", "end", "n_tokens", "doc_tokens"])

    columns = [F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")]
    return docs.select(*columns, *[F.col(c) for c in [spans_col] if c]).mapInArrow(run, SCHEMA)


def field_spans(df: DataFrame, fields: list[str], separator: str = "\n\n",
                text: str = "text", spans: str = "spans") -> DataFrame:
    """Join text columns into one document, with the span of each field.

    A null field counts as empty. The separator after a field belongs to it.
    """
    values = [F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields]
    values = [F.concat(v, F.lit(separator)) for v in values[:-1]] + values[-1:]
    ends, total = [], F.lit(0).cast("bigint")
    for value in values:
        total = total + F.length(value)
        ends.append(total)
    starts = [F.lit(0).cast("bigint"), *ends[:-1]]
    return df.withColumns({
        text: F.concat(*values),
        spans: F.array(*[F.struct(F.lit(f).alias("name"), a.alias("start"), b.alias("end"))
                         for f, a, b in zip(fields, starts, ends, strict=True)])})


def paragraph_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of each whole text."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return section_token_counts(docs, read_definition()).drop("name")
