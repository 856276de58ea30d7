"""Stretches of text in which a group of words repeats over and over, and texts without the repeats."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.words import Words, slices, split_chunks


@dataclass
class Runs:
    """Runs of several texts, by text, first word and period. ``start`` counts from the first word of all texts."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def find_runs(words: Words, min_periods: int = 4, min_words: int = 6) -> Runs:
    """Maximal stretches whose words equal those a smallest ``period`` before them.

    A run has at least ``min_periods`` (2 or more) periods and ``min_words`` words. An earlier occurrence of a
    word puts it on the diagonal of its lag; consecutive words on one diagonal add to its match
    length, and where a diagonal ends with enough of them there was a run. A frequent word has too
    many earlier occurrences to follow them all, so words are compared together with the words
    after them: in contexts of 1, 2, 4, ... words. Inside a run of a period up to the context's length,
    the latest earlier occurrence of a context lies exactly one period back, so one diagonal per word
    is enough. Each step keeps only contexts that occur twice in their text; time is near linear.
    """
    n = len(words.codes)
    owner = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    place, name = np.arange(n), owner * np.int64(len(words.distinct)) + words.codes
    name_at, found, size = np.full(n + 1, -1, np.int64), [], 1
    while len(place):
        order = np.argsort(name, kind="stable")
        again = name[order[1:]] == name[order[:-1]]
        lag = np.zeros(len(place), np.int64)
        lag[order[1:]] = np.where(again, place[order[1:]] - place[order[:-1]], 0)
        on = np.nonzero((lag > size // 2) & (lag <= size))[0]
        ends = np.nonzero((np.diff(place[on]) != 1) | (np.diff(lag[on]) != 0))[0]
        if len(on):
            first, last = on[np.append(0, ends + 1)], on[np.append(ends, len(on) - 1)]
            start, period = place[first] - lag[first], lag[first]
            length = place[last] + size - start
            long_enough = length >= np.maximum(min_words, min_periods * period)
            found.append(np.stack([start, length, period])[:, long_enough])
        # Longer contexts can only occur twice where both their halves do.
        twice = np.zeros(len(place), bool)
        twice[order[1:]] |= again
        twice[order[:-1]] |= again
        rank = np.empty(len(place), np.int64)
        rank[order] = np.cumsum(np.append(0, ~again))[: len(place)]
        place, rank = place[twice], rank[twice]
        name_at[place] = rank
        rest = name_at[np.minimum(place + size, n)]
        name_at[place] = -1
        whole = rest >= 0
        whole[whole] = owner[place[whole]] == owner[place[whole] + size]
        place, name = place[whole], rank[whole] * np.int64(n + 1) + rest[whole]
        size *= 2
    start, length, period = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
    order = np.lexsort([period, start])
    return Runs(owner[start[order]], start[order], length[order], period[order])


def collapse(words: Words, runs: Runs) -> pa.Array:
    """Each text without the words of a run after its first period; kept words are joined by one space."""
    covered = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(covered, runs.start + runs.period, 1)
    np.add.at(covered, runs.start + runs.length, -1)
    kept = np.cumsum(covered)[:-1] == 0
    offsets = np.append(0, np.cumsum(kept))[words.starts]
    taken = words.distinct.take(pa.array(words.codes[kept]))
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), taken), pa.scalar(" ", pa.large_string())).cast(pa.string())


def periodic_runs(text: Column) -> Column:
    """Struct of a text's ``runs`` (``start, length, period`` in words, by start and period) and its ``collapsed`` form.

    Words are what ASCII white space separates, compared as written and numbered from 0. Null and
    empty texts have no runs and an empty form.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    def found(texts: pa.Array) -> pa.Array:
        lists, forms = [pa.array([], pa.list_(run))], [pa.array([], pa.string())]
        for part in slices(pa.record_batch([texts], ["text"]), "text"):
            words = split_chunks(part.column("text"))
            runs = find_runs(words)
            values = [runs.start - words.starts[runs.text], runs.length, runs.period]
            offsets = np.searchsorted(runs.text, np.arange(len(words.starts))).astype(np.int32)
            lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(v) for v in values], fields=list(run))))
            forms.append(collapse(words, runs))
        return pa.StructArray.from_arrays([pa.concat_arrays(lists), pa.concat_arrays(forms)], ["runs", "collapsed"])

    return found(text)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """One row per document: number of runs, its most repetitive one, and digests to compare results by.

    ``start, length, period`` and ``exponent_milli`` (thousandths of periods, rounded down) describe the run
    with the most periods, the earliest and then the shortest period of equal ones; they are null
    without a run. ``runs_sha256`` covers a line per run, ``collapsed_sha256`` the collapsed text.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    def by_periods(a: Column, b: Column) -> Column:
        ahead = b["length"] * a["period"] - a["length"] * b["period"]
        return F.signum(F.when(ahead != 0, ahead).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])).cast("int")

    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.runs", "found.collapsed")
    top = found.withColumn("top", F.get(F.array_sort("runs", by_periods), F.lit(0)))
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
