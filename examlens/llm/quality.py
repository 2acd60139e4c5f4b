"""Text quality by the perplexity of a Kneser-Ney n-gram model.

The model is an interpolated modified Kneser-Ney model over n-grams of
characters of any script, trained on text that people labelled as good.  It
grows with that text: n-grams are counted per task, summed by a shuffle, and
the counts of contexts and shorter n-grams join them there, so no table has to
fit in one place.  The commonest n-grams, a bounded number, travel to the
documents; documents look the others up by a join.  A document is judged by its
perplexity against quantiles of its own language.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlens.llm.common import stage, text_blocks, worker_state
from examlens.session import tune_session
from examlens.sources.tables import read_table

ORDER = 5
LOWEST, HIGHEST = 0.001, 0.995
MARGIN = 1.1
# One in so many trusted documents sets the limits and trains nothing.
LIMIT_SHARE = 5
# N-grams whose chances every task holds, at most; 12 bytes each.
COMMON = 1 << 20
# Distinct n-grams a task gathers before it hands them on.
GATHERED = 1 << 21
SYMBOLS_AT_ONCE = 1 << 21
LANGUAGES = 10_000
EDGE, SPACE = 10, 32
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code points of texts with edge marks before each, the places of real symbols, and each one's text.

    Runs of white space and control characters count as one space.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    white = (codes <= SPACE) | (codes == 0xA0)
    again = np.append(False, white[:-1])[: len(white)] & white
    starts = np.cumsum(sizes) - sizes
    again[starts[sizes > 0]] = False
    owner = np.repeat(np.arange(len(texts)), sizes)[~again]
    at = np.arange(len(owner)) + (ORDER - 1) * (owner + 1)
    line = np.full(len(owner) + (ORDER - 1) * len(texts), EDGE, np.uint32)
    line[at] = np.where(white, SPACE, codes)[~again]
    return line, at, owner


def _grams(line: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each place, a row of code points each."""
    return line[at[:, None] + np.arange(1 - ORDER, 1)]


def _keys(columns: Iterable[np.ndarray]) -> np.ndarray:
    """64-bit keys of n-grams given symbol by symbol."""
    keys = np.uint64(0)
    for column in columns:
        keys = (keys + column + np.uint64(1)) * FACTOR
        keys ^= keys >> np.uint64(29)
    return keys


def _text_parts(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, line, places, their texts, keys) over a batch, a bounded number of symbols at once."""
    for rows, _, _ in text_blocks(batch):
        texts = batch.column("text").slice(rows.start, rows.stop - rows.start).to_pylist()
        line, at, owner = _symbols([t or "" for t in texts])
        for first in range(0, len(at), SYMBOLS_AT_ONCE):
            part = at[first : first + SYMBOLS_AT_ONCE]
            yield rows, line, part, owner[first : first + SYMBOLS_AT_ONCE], _keys(line[part + i] for i in range(1 - ORDER, 1))


def _strings(grams: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(grams, "<u4").view(f"<U{ORDER}").ravel()


def count_grams(docs: DataFrame) -> DataFrame:
    """(gram, seen, n) over all texts: occurrences, and those in documents whose `trains` is true."""

    def summed(parts: list[pd.DataFrame]) -> pd.DataFrame:
        return pd.concat(parts).groupby("key", sort=False).agg({"gram": "first", "seen": "sum", "n": "sum"}).reset_index()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            trains = batch.column("trains").to_numpy(zero_copy_only=False).astype(bool)
            for rows, line, at, owner, keys in _text_parts(batch):
                code, distinct = pd.factorize(keys)
                where = np.zeros(len(distinct), np.int64)
                where[code] = at
                held.append(pd.DataFrame({
                    "key": distinct, "gram": _strings(_grams(line, where)).astype(object), "seen": np.bincount(code, minlength=len(distinct)),
                    "n": np.bincount(code[trains[rows][owner]], minlength=len(distinct)),
                }))
                size += len(distinct)
                if size > GATHERED:
                    held = [summed(held)]
                    size = len(held[0])
                    if size > GATHERED // 2:
                        yield pa.RecordBatch.from_pandas(held[0][["gram", "seen", "n"]], preserve_index=False)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pandas(summed(held)[["gram", "seen", "n"]], preserve_index=False)

    return docs.select("text", "trains").mapInArrow(run, "gram string, seen long, n long").groupBy("gram").agg(F.sum("seen").alias("seen"), F.sum("n").alias("n"))


def _discount(grams: DataFrame) -> F.Column:
    """What an n-gram's count gives up, from how many n-grams occur once to four times."""
    found = grams.agg(*[F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4)]).first()
    n1, n2, n3, n4 = (max(1, k) for k in found)
    y = n1 / (n1 + 2 * n2)
    once, twice, more = (min(max(d, 0.0), k) for k, d in ((1.0, 1 - 2 * y * n2 / n1), (2.0, 2 - 3 * y * n3 / n2), (3.0, 3 - 4 * y * n4 / n3)))
    n = F.col("n")
    return F.when(n == 0, 0.0).when(n == 1, once).when(n == 2, twice).otherwise(more)


def kneser_ney(grams: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, seen, chance): the probability of each n-gram's last symbol after the others.

    `grams` has (gram, seen, n) with n the count in training text, 0 for
    n-grams to be judged that it lacks.  Shorter n-grams count in how many
    contexts they occur, and get what the discounts of longer ones free.
    """
    if order == 1:
        # One row for each character that occurs.
        free = _discount(grams)
        whole = grams.agg(F.sum("n").alias("n"), F.sum(free).alias("free"), F.count("*").alias("rows")).first()
        if not whole["n"]:
            return grams.select("gram", "seen", F.lit(1 / max(1, whole["rows"])).alias("chance"))
        return grams.select("gram", "seen", ((F.col("n") - free + whole["free"] / whole["rows"]) / whole["n"]).alias("chance"))
    rest = F.substring("gram", 2, order - 1)
    shorter = grams.groupBy(rest.alias("gram")).agg(F.sum("seen").alias("seen"), F.count(F.when(F.col("n") > 0, 1)).alias("n"))
    lower = kneser_ney(stage(shorter, f"grams-{order - 1}"), order - 1).select(F.col("gram").alias("rest"), F.col("chance").alias("below"))
    # A context has a row for each character that follows it.
    context = Window.partitionBy(F.substring("gram", 1, order - 1))
    counted = grams.withColumn("less", _discount(grams)).select(
        "gram", "seen", rest.alias("rest"), (F.col("n") - F.col("less")).alias("own"), F.sum("n").over(context).alias("total"), F.sum("less").over(context).alias("free"))
    chance = F.when(F.col("total") > 0, (F.col("own") + F.col("free") * F.col("below")) / F.col("total")).otherwise(F.col("below"))
    return counted.join(lower.hint("merge"), "rest").select("gram", "seen", chance.alias("chance"))


def _common(model: DataFrame) -> tuple[pd.DataFrame, F.Column]:
    """The commonest n-grams, COMMON at most, and the condition that they meet."""
    size = F.floor(F.log2("seen") * 4)
    sizes = sorted(model.groupBy(size.alias("size")).count().collect(), reverse=True)  # 4 rows for each doubling of a count
    room = np.cumsum([r["count"] for r in sizes]) <= COMMON
    least = min((r["size"] for r, fits in zip(sizes, room, strict=True) if fits), default=1 << 10)
    return model.where(size >= least).select("gram", "bits").toPandas(), size >= least


def perplexities(docs: DataFrame, model: DataFrame) -> DataFrame:
    """(doc_id, lang, perplexity): null for texts without a character.

    `model` has (gram, seen, bits) for every n-gram of the documents.
    """
    table, is_common = _common(model)
    codes = np.array(table["gram"].tolist(), f"<U{ORDER}").view("<u4").reshape(-1, ORDER)
    shared = docs.sparkSession.sparkContext.broadcast((_keys(codes.T), np.append(table["bits"].to_numpy(np.float32), np.float32(0))))
    own_model = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits = shared.value
        index = worker_state(("common n-grams", own_model), lambda: pd.Index(keys))
        for batch in batches:
            spent, symbols = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            rare_rows, rare = [np.array([], np.int64)], [np.array([], object)]
            for rows, line, at, owner, own in _text_parts(batch):
                slot = index.get_indexer(own)
                size = rows.stop - rows.start
                spent[rows] += np.bincount(owner, bits[slot], size)  # slot -1 holds 0
                symbols[rows] += np.bincount(owner, minlength=size)
                missing = slot < 0
                rare_rows.append(owner[missing] + rows.start)
                rare.append(_strings(_grams(line, at[missing])).astype(object))
            ends = np.append(0, np.cumsum(np.bincount(np.concatenate(rare_rows), minlength=batch.num_rows)))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rare), pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array(spent), pa.array(symbols), lists], ["doc_id", "lang", "spent", "symbols", "rare"])

    schema = "doc_id long, lang string, spent double, symbols long, rare array<string>"
    # Stored, the row numbers stay the same whoever reads them.
    scored = stage(docs.select("doc_id", "lang", "text").mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "common-n-grams")
    asked = scored.select("row", F.explode("rare").alias("gram")).groupBy("row", "gram").count()
    more = asked.join(model.where(~is_common).select("gram", "bits").hint("merge"), "gram").groupBy("row").agg(F.sum(F.col("bits") * F.col("count")).alias("more"))
    whole = F.col("spent") + F.coalesce("more", F.lit(0.0))
    return scored.join(more.hint("merge"), "row", "left").select("doc_id", "lang", F.when(F.col("symbols") > 0, F.pow(F.lit(2.0), whole / F.col("symbols"))).alias("perplexity"))


def judge_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Score every row's whole text and say which to keep.

    `trusted` has the doc_id of documents known to be good.  Four in five train
    the model; the others, which it hasn't seen, set the limits.  A text stays
    if its perplexity lies within the limits of its language: the outermost
    quantiles of trusted texts, with a margin.  Languages without trusted text,
    and null, use the limits over all languages; without any, all texts stay.
    Null and empty texts have no perplexity and stay.  Returns doc_id,
    perplexity, lowest, highest and kept, a row per row of `docs`.
    """
    # The list of trusted documents grows with the corpus: a merge join at every size.
    trusted = trusted.select("doc_id").distinct().withColumn("trains", F.pmod(F.xxhash64("doc_id"), F.lit(LIMIT_SHARE)) != 0).hint("merge")
    flagged = docs.select("doc_id", "text").join(trusted, "doc_id", "left").withColumn("trains", F.coalesce("trains", F.lit(False)))
    model = stage(kneser_ney(stage(count_grams(flagged), "grams")).select("gram", "seen", (-F.log2("chance")).cast("float").alias("bits")), "model")
    scored = stage(perplexities(docs, model), "perplexities")
    known = scored.join(trusted.where("not trains"), "doc_id", "left_semi")
    limits = [F.percentile_approx("perplexity", q, 10_000).alias(name) for q, name in ((LOWEST, "lowest"), (HIGHEST, "highest"))]
    by_language = stage(known.where("lang is not null").groupBy(F.col("lang").alias("_lang")).agg(*limits), "limits")
    overall = known.agg(*limits).first()
    low, high = (F.coalesce(c, F.lit(o).cast("double")) for c, o in (("lowest", overall["lowest"]), ("highest", overall["highest"])))
    # A hot language would fill one task of a shuffle; few languages fit everywhere.
    by_language = by_language.hint("broadcast" if by_language.count() <= LANGUAGES else "merge")
    judged = scored.join(by_language, F.col("lang") == F.col("_lang"), "left").select("doc_id", "perplexity", (low / MARGIN).alias("lowest"), (high * MARGIN).alias("highest"))
    return judged.withColumn("kept", F.coalesce(F.col("perplexity").between(F.col("lowest"), F.col("highest")), F.lit(True)))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all stored documents; those labelled as good are the trusted text."""
    docs = read_table(tune_session(spark), data_dir, "documents")
    return judge_quality(docs, read_table(spark, data_dir, "labels").where("quality = 1"))
