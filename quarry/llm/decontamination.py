"""Find benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, capitalised words and units after a number
are replaced by placeholders of their type. Windows of template tokens from
documents and benchmark items are joined by hash. Where windows meet, the
values behind the placeholders are compared: in a re-parameterised copy, equal
values of the item stand for equal values in the document. Windows that go
against what most others say of a value do not count.

A window of mostly numbers and names would have the template of many others,
and so would a short question. These are compared word for word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import wordhash
from quarry.session import table_path

#: Template tokens in a window, and how many of them must be plain words.
WINDOW, PLAIN = 8, 4
#: Fewest words of an item that is looked for inside texts; a shorter one is ordinary speech and must be the whole text.
SHORTEST = 4
#: Share of an item's windows that a document must hold consistently to count as contaminated.
COVERAGE = 0.3
#: Words that are units when they follow a number.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "ft", "feet", "mile", "miles", "mg", "g", "kg", "lb", "lbs",
         "ml", "l", "litre", "litres", "liter", "liters", "s", "sec", "second", "seconds", "min", "minute",
         "minutes", "h", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years",
         "percent", "dollar", "dollars", "euro", "euros", "cent", "cents", "usd", "eur", "mph", "kmh", "degrees")
#: Bits of the filter that spares most document windows the join; a power of two, 4 MB.
FILTER_BITS = 1 << 25

WINDOWS = "id bigint, place bigint, template bigint, verbatim boolean, size int, slots array<bigint>"


def template_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, template hash, value hash) per word; the value of a plain word is 0."""
    classes = wordhash.word_and_mark_classes()
    text, words, at, size = wordhash.hash_words(data, offsets, classes, wordhash.lower_table())
    letters = classes[data[at]] == 1
    text, words, at, size = (x[letters] for x in (text, words, at, size))
    if not len(text):
        return text, words, words
    digits = np.add.reduceat(((data >= 48) & (data <= 57)).astype(np.int64), np.stack((at, at + size - 1), 1).ravel())
    first = data[at]
    number = (first >= 48) & (first <= 57) & (digits[::2] >= size - 1)
    following = data[np.minimum(at + 1, len(data) - 1)]
    name = (first >= 65) & (first <= 90) | (first == 0xC3) & (following >= 0x80) & (following <= 0x9E)
    unit_text = pa.array(UNITS)
    units = np.sort(wordhash.hash_words(*wordhash.text_bytes(unit_text), classes)[1])
    unit = np.isin(words, units) & ~number
    unit[1:] &= number[:-1] & (text[1:] == text[:-1])
    unit[0] = False
    kind = np.select([number, unit, name], [1, 2, 3], 0).astype(np.uint64)
    return text, np.where(kind > 0, kind, words), np.where(kind > 0, words, np.uint64(0))


def template_windows(column: pa.Array, short: Sequence[int], inside: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """(text number, first token, hash, verbatim, tokens, values) of each window, in slices.

    Windows of WINDOW tokens, or of all in a shorter text, are hashed by their
    template if they have enough plain words, else by the words themselves.
    Windows of the lengths in ``short`` are hashed by their words: all those
    ``inside`` the texts, from SHORTEST on, or only those that are a whole text.
    """
    data, offsets = wordhash.text_bytes(column)
    for low, high in wordhash.slices(offsets):
        text, tokens, values = template_tokens(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        if not len(text):
            continue
        words = np.where(values > 0, values, tokens)
        edges = wordhash.bounds(text, high - low)
        sizes = np.diff(edges)[text]
        place = np.arange(len(text)) - edges[text]
        plain = np.concatenate(([0], np.cumsum(values == 0)))
        padded = np.concatenate((values, np.zeros(WINDOW, np.uint64)))
        for width in (WINDOW, *short):
            whole, hashes = wordhash.hash_shingles(text, words, width)
            firsts = np.flatnonzero((place + width <= sizes) | (place == 0))
            length = np.minimum(sizes[firsts], width)
            verbatim = np.ones(len(firsts), dtype=bool)
            keep = slice(None)
            if width == WINDOW:
                verbatim = plain[firsts + length] - plain[firsts] < np.minimum(PLAIN, length)
                hashes = np.where(verbatim, hashes, wordhash.hash_shingles(text, tokens, width)[1])
            else:
                keep = (sizes[firsts] >= width) if inside and width >= SHORTEST else (sizes[firsts] == width)
            firsts, length = firsts[keep], length[keep]
            found = padded[firsts[:, None] + np.arange(WINDOW)]
            found[np.arange(WINDOW) >= length[:, None]] = 0
            yield low + whole[keep], place[firsts], hashes[keep], verbatim[keep], length, found


def windows(texts: DataFrame, short: Sequence[int], wanted: np.ndarray | None = None) -> DataFrame:
    """Windows of items (id, text), or those inside documents whose bit is set in the filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in template_windows(batch.column(1), short, wanted is not None):
                if wanted is not None:
                    bit = (found[2] % np.uint64(FILTER_BITS)).astype(np.int64)
                    keep = wanted[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1
                    found = [x[keep] for x in found]
                text, place, template, verbatim, size, values = found
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text)), pa.array(place), pa.array(template.view(np.int64)),
                     pa.array(verbatim), pa.array(size.astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, WINDOW, dtype=np.int32)),
                                              pa.array(values.ravel().view(np.int64)))],
                    names=["id", "place", "template", "verbatim", "size", "slots"])

    return texts.mapInArrow(run, WINDOWS)


def window_filter(items: DataFrame) -> np.ndarray:
    """A bit for each hash that a benchmark window has, as FILTER_BITS / 8 bytes."""
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    bit = F.col("template").bitwiseAND(FILTER_BITS - 1)
    bytes_ = items.select(bit.alias("bit")).groupBy(F.shiftright("bit", 3).alias("byte")).agg(
        F.expr("bit_or(shiftleft(1, cast(bit & 7 as int))) as mask"))
    found = bytes_.toArrow()
    bits[found["byte"].to_numpy()] = found["mask"].to_numpy()
    return bits


def once(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
    """``use`` applied to a value that is computed once, however often it is read."""
    return F.transform(F.array(value), use)[0]


def supported(held: str) -> F.Column:
    """Places of a passage's windows (at, values) without those that hold an outvoted value."""
    def votes(pairs: F.Column) -> F.Column:
        return F.transform(F.array_distinct(pairs), lambda x: F.struct(
            x["item_slots"].alias("item"), F.size(F.filter(pairs, lambda y: y == x)).alias("n"),
            (x["item_slots"] == x["slots"]).alias("same"), x["slots"].alias("slots"), x.alias("pair")))

    def outvoted(found: F.Column) -> F.Column:
        return F.transform(F.filter(found, lambda x: F.exists(
            found, lambda y: (y["item"] == x["item"]) & (y > x))), lambda x: x["pair"])

    def places(pairs: F.Column) -> F.Column:
        return F.transform(F.filter(held, lambda w: ~F.arrays_overlap(w["values"], pairs)), lambda w: w["at"])

    return once(F.flatten(F.col(held)["values"]), lambda x: once(votes(x), lambda y: once(outvoted(y), places)))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, coverage and same_values.

    ``benchmark`` has item_id and text. ``coverage`` is the share of the
    item's windows found in the document with consistent values, or of those
    compared by template if that is more; COVERAGE at least. Where a value of
    the item meets several in one passage, the one in most windows holds and
    the windows with another are left out; ``same_values`` tells whether all
    values are the item's own. An item shorter than a window is found word for
    word inside texts, but for one under SHORTEST words, and with other values
    only where it is the whole text. Null, empty and wordless texts match
    nothing; repeated documents or items are reported once. Other columns are
    not read.
    """
    items = windows(benchmark.select(F.col("item_id").cast("bigint").alias("id"), "text").distinct(),
                    range(1, WINDOW)).select(
        F.col("id").alias("item_id"), F.col("place").alias("item_place"), "template", "size",
        F.col("slots").alias("item_slots"), "verbatim")
    # Less than WINDOW lengths; documents are searched only for those that occur.
    short = [r["size"] for r in items.filter(F.col("size") < WINDOW).select("size").distinct().collect()]
    found = windows(docs.select(F.col("doc_id").cast("bigint").alias("id"), "text"), short, window_filter(items)).select(
        "id", "place", "template", "size", "verbatim", "slots")
    # The same passage at the same distance; its windows are few, as an item is.
    shift = (F.col("place") - F.col("item_place")).alias("shift")
    values = F.filter(F.arrays_zip("item_slots", "slots"), lambda x: x["item_slots"] != 0)
    at = F.struct(F.col("item_place").alias("place"), "verbatim")
    passages = (found.join(items, ["template", "size", "verbatim"])
                .groupBy(F.col("id").alias("doc_id"), "item_id", shift)
                .agg(F.collect_set(F.struct(at.alias("at"), values.alias("values"))).alias("held"))
                .withColumn("values", F.array_distinct(F.flatten("held.values"))))
    consistent = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda x: x["item_slots"])))
    passages = passages.withColumn("places", F.when(consistent, F.col("held.at")).otherwise(supported("held")))
    same = F.forall("values", lambda x: x["item_slots"] == x["slots"])

    def counts(place: str, verbatim: str, names: tuple[str, str]) -> list[F.Column]:
        return [F.count_distinct(place).alias(names[0]),
                F.count_distinct(F.when(~F.col(verbatim), F.col(place))).alias(names[1])]

    sizes = items.groupBy("item_id").agg(*counts("item_place", "verbatim", ("n", "n_templates")))
    templates = F.when(F.col("n_templates") > 0, F.col("held_templates") / F.col("n_templates"))
    return (passages.select("doc_id", "item_id", same.alias("same"), F.explode("places").alias("p"))
            .groupBy("doc_id", "item_id").agg(*counts("p.place", "p.verbatim", ("held", "held_templates")),
                                              F.min("same").alias("same_values"))
            .join(sizes, "item_id").withColumn("coverage", F.greatest(F.col("held") / F.col("n"), templates))
            .filter(F.col("coverage") >= COVERAGE).select("doc_id", "item_id", "coverage", "same_values"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it holds."""
    return contaminated(spark.read.parquet(table_path(folder, "documents")),
                        spark.read.parquet(table_path(folder, "benchmark")))
