"""Mixing a corpus to target shares of sources, languages and topics.

Tokens are counted for every combination of source, language and topic. Iterative proportional
fitting rakes the combinations' weights until all three sets of shares hold, and each document is
then drawn in proportion to its combination's weight. Documents of a combination that must supply
more tokens than it has are drawn several times, so that the shares hold for what is drawn.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litlake.llm.common import documents
from litlake.llm.features import TRIGRAM_COLUMNS, map_texts, sampled, trigram_vector
from litlake.sources.storage import materialize

TOPICS = 8
#: Texts from which topics are learned, about.
TOPIC_TEXTS = 3000
#: Target shares are the natural ones to this power: below 1, small sources and languages gain.
TEMPERATURE = 0.8
#: Share of all tokens to draw.
DRAWN = 0.8
#: Combinations that are raked in the driver's memory; more are raked where they lie.
DRIVER_CELLS = 200_000
OTHER = "other"

_BY = ("source", "lang", "topic")
_log = logging.getLogger(__name__)


def learn_topics(docs: DataFrame, total: int, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Centres of ``TOPICS`` clusters of texts by their letter trigrams (spherical k-means)."""
    rows = map_texts(
        sampled(docs, id_col, min(1.0, TOPIC_TEXTS / max(total, 1))), [id_col], text_col,
        lambda t: (trigram_vector(t.encode("utf-8", "replace")).tobytes(),), "vector binary",
    ).orderBy(id_col).collect()
    x = np.array([np.frombuffer(r[1], np.float32) for r in rows]).reshape(-1, TRIGRAM_COLUMNS)
    centres = np.zeros((TOPICS, TRIGRAM_COLUMNS), np.float32)
    x = x[x.any(axis=1)]
    if not len(x):
        return centres
    centres = x[np.arange(TOPICS) * len(x) // TOPICS]
    for _ in range(20):
        own = np.argmax(x @ centres.T, axis=1)
        for k in range(TOPICS):
            if (own == k).any():
                mean = x[own == k].mean(axis=0)
                centres[k] = mean / max(np.linalg.norm(mean), 1e-9)
    return centres


def rake(tokens: np.ndarray, codes: np.ndarray, targets: list[np.ndarray], rounds: int = 1000) -> np.ndarray:
    """Weights of the cells so that weighted tokens meet the target shares in every dimension.

    ``codes`` has a row of category numbers for each dimension. Stops when all shares are met to
    one in a million.
    """
    weighted = tokens / max(tokens.sum(), 1)
    for _ in range(rounds):
        worst = 0.0
        for code, target in zip(codes, targets):
            share = np.bincount(code, weighted, len(target))
            factor = np.divide(target, share, out=np.ones_like(target), where=share > 0)
            worst = max(worst, np.abs(factor[target > 0] - 1).max(initial=0))
            weighted = weighted * factor[code]
        if worst < 1e-6:
            break
    return np.divide(weighted * tokens.sum(), tokens, out=np.zeros_like(weighted), where=tokens > 0)


def draw_rates(tokens: np.ndarray, weights: np.ndarray, drawn: float) -> np.ndarray:
    """Expected copies of each cell's documents: in proportion to the weights, ``drawn`` of all tokens."""
    return weights * (drawn * tokens.sum() / max(tokens @ weights, 1e-12))


def report_missed(column: str, count: int, value: str, share: float, target: float) -> None:
    _log.warning("%d values of %s cannot get their target shares; %r gets %.4f instead of %.4f", count, column, value, share, target)


def _targets(column: str, values: np.ndarray, tokens: np.ndarray, targets: dict[str, dict[str, float]] | None) -> np.ndarray:
    """The target shares of a column's values; those that given targets do not name get none."""
    given = (targets or {}).get(column)
    share = tokens**TEMPERATURE if given is None else np.array([given.get(v, 0.0) for v in values])
    return share / max(share.sum(), 1e-12)


def _check(column: str, values: np.ndarray, target: np.ndarray, drawn: np.ndarray, targets: dict[str, dict[str, float]] | None) -> None:
    """Report targets that the drawn tokens miss by over 1%, those of absent values too."""
    given = (targets or {}).get(column)
    wanted = dict(zip(values, target)) if given is None else {v: t / sum(given.values()) for v, t in given.items()}
    got = dict(zip(values, drawn / max(drawn.sum(), 1e-12)))
    missed = [v for v, t in wanted.items() if abs(got.get(v, 0.0) - t) > 0.01 * t]
    if missed:
        worst = max(missed, key=lambda v: abs(got.get(v, 0.0) - wanted[v]))
        report_missed(column, len(missed), worst, got.get(worst, 0.0), wanted[worst])


def _grouped(rows: list, columns: tuple[str, ...], tokens: np.ndarray, targets: dict[str, dict[str, float]] | None) -> list[tuple]:
    """For each column: its name, its values, each row's value number and the target shares."""
    out = []
    for c in columns:
        values, code = np.unique(np.array([r[c] for r in rows], object), return_inverse=True)
        out.append((c, values, code, _targets(c, values, np.bincount(code, tokens, len(values)), targets)))
    return out


def rates_on_driver(cells: DataFrame, targets: dict[str, dict[str, float]] | None, drawn: float) -> DataFrame:
    """(source, lang, topic, weight, probability) of all cells, raked in memory."""
    rows = cells.orderBy(*_BY).collect()
    tokens = np.array([float(r["tokens"]) for r in rows])
    columns = _grouped(rows, _BY, tokens, targets)
    weights = rake(tokens, np.array([code for _, _, code, _ in columns]).reshape(len(_BY), -1), [share for *_, share in columns])
    rates = draw_rates(tokens, weights, drawn)
    for c, values, code, share in columns:
        _check(c, values, share, np.bincount(code, tokens * rates, len(values)), targets)
    return F.broadcast(cells.sparkSession.createDataFrame(
        [(*(r[c] for c in _BY), float(w), float(p)) for r, w, p in zip(rows, weights, rates)],
        ", ".join(f"{c} string" for c in _BY) + ", weight double, probability double",
    ))


def rates_by_source(cells: DataFrame, targets: dict[str, dict[str, float]] | None, drawn: float, rounds: int = 1000) -> DataFrame:
    """What ``rates_on_driver`` returns, for any number of sources.

    A source's factor follows from its own cells and the weights of the pairs of language and
    topic. Only sums over these pairs are collected, and raked until their weights stand still.
    """
    spark = cells.sparkSession
    pairs = cells.groupBy("lang", "topic").agg(F.sum("tokens").alias("tokens")).orderBy("lang", "topic").collect()
    tokens = np.array([float(r["tokens"]) for r in pairs])
    columns = _grouped(pairs, ("lang", "topic"), tokens, targets)
    codes, shares = np.array([code for _, _, code, _ in columns]), [share for *_, share in columns]
    numbers = F.broadcast(spark.createDataFrame([(r["lang"], r["topic"], i) for i, r in enumerate(pairs)], "lang string, topic string, pair long"))
    sources = cells.join(numbers, ["lang", "topic"]).groupBy("source").agg(
        F.collect_list(F.struct("pair", "tokens")).alias("cells"), F.sum("tokens").alias("tokens"))
    if targets and "source" in targets:
        wanted = spark.createDataFrame([(v, float(t)) for v, t in targets["source"].items()], "source string, target double")
        sources = sources.join(wanted, "source", "left").fillna(0.0, ["target"])
    else:
        wanted, sources = None, sources.withColumn("target", F.pow("tokens", F.lit(TEMPERATURE)))
    sources = materialize(sources.select("source", "target", "cells"))
    wanted = wanted or sources.select("source", "target")

    def weighted(weights: np.ndarray) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = batch.column("cells")
                own = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                pair, n = (x.to_numpy() for x in lists.flatten().flatten())
                share = np.bincount(own, n * weights[pair], len(lists))
                factor = np.divide(batch.column("target").to_numpy(), share, out=np.zeros(len(lists)), where=share > 0)[own]
                yield pa.RecordBatch.from_arrays([
                    batch.column("source").take(pa.array(own)), *map(pa.array, (pair, n, factor, factor * weights[pair] * (n > 0))),
                ], names=["source", "pair", "tokens", "factor", "weight"])

        return sources.mapInArrow(run, "source string, pair long, tokens long, factor double, weight double")

    weights = np.ones(len(pairs))
    for _ in range(rounds):
        sums = np.zeros(len(pairs))
        for pair, n in weighted(weights).groupBy("pair").agg(F.sum(F.col("tokens") * F.col("factor"))).collect():
            sums[pair] = n
        before, weights = weights, rake(sums, codes, shares)
        if np.abs(weights - before).max(initial=0) <= 1e-6 * weights.max(initial=0):
            break
    table = materialize(weighted(weights))
    mass = np.zeros(len(pairs))
    for pair, n in table.groupBy("pair").agg(F.sum(F.col("tokens") * F.col("weight"))).collect():
        mass[pair] = n
    for c, values, code, share in columns:
        _check(c, values, share, np.bincount(code, mass, len(values)), targets)
    share = F.coalesce(F.col("mass") / F.lit(float(max(mass.sum(), 1e-12))), F.lit(0.0))
    target = F.col("target") / F.lit(float(wanted.agg(F.sum("target")).first()[0] or 1))
    missed = wanted.join(table.groupBy("source").agg(F.sum(F.col("tokens") * F.col("weight")).alias("mass")), "source", "left").select(
        "source", share.alias("share"), target.alias("target")).filter("abs(share - target) > 0.01 * target")
    count, worst = missed.agg(F.count(F.lit(1)), F.max_by(F.struct("source", "share", "target"), F.abs(F.col("share") - F.col("target")))).first()
    if count:
        report_missed("source", count, *worst)
    scale = float(tokens.sum() / max(mass.sum(), 1e-12))
    return table.join(numbers, "pair").select(
        *_BY, (F.col("weight") * scale).alias("weight"), (F.col("weight") * scale * drawn).alias("probability"))


def mix(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, drawn: float = DRAWN,
        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with its draw: (id, source, lang, topic, tokens, weight, probability, copies, kept).

    ``targets`` may give the shares of the values of source, lang or topic; otherwise they are the
    natural shares to the power ``TEMPERATURE``. Null sources and languages are a value of their
    own, ``other``. A null or blank text has no tokens and is drawn with its combination.
    ``probability`` is the expected number of ``copies`` to draw; where it is over 1, every row is
    drawn at least once. Targets that the corpus cannot meet are logged. The draw depends on the id
    and its combination alone, so it can be repeated.
    """
    centres = learn_topics(docs, docs.count(), id_col, text_col)

    def topic(text: str) -> tuple[str, int]:
        return f"topic{int(np.argmax(centres @ trigram_vector(text.encode('utf-8', 'replace'))))}", len(text.split())

    rows = materialize(map_texts(
        docs.select(F.col(id_col).alias("id"), F.coalesce("source", F.lit(OTHER)).alias("source"),
                    F.coalesce("lang", F.lit(OTHER)).alias("lang"), F.col(text_col).alias("text")),
        ["id", "source", "lang"], "text", topic, "topic string, tokens long",
    ))
    cells = materialize(rows.groupBy(*_BY).agg(F.sum("tokens").alias("tokens")))
    table = (rates_on_driver if cells.count() <= DRIVER_CELLS else rates_by_source)(cells, targets, drawn)
    chance = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1 << 30)) / (1 << 30)
    copies = F.floor("probability") + (chance < F.col("probability") - F.floor("probability")).cast("long")
    return rows.join(table, list(_BY)).withColumn("copies", copies).select(
        F.col("id").alias(id_col), *_BY, "tokens", "weight", "probability", "copies", (F.col("copies") > 0).alias("kept")
    )


def draw(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, drawn: float = DRAWN,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The drawn rows of ``docs``, with all their columns, each as often as it is drawn.

    Rows that repeat an id share the fate of the one drawn least.
    """
    drawn_again = mix(docs, targets, drawn, id_col, text_col).filter("copies <> 1").groupBy(id_col).agg(F.min("copies").alias("_copies"))
    copies = F.coalesce("_copies", F.lit(1))
    return docs.join(drawn_again, id_col, "left").filter(copies > 0).select(
        *docs.columns, F.explode(F.sequence(F.lit(1), copies)).alias("_copy")).select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's draw for a mixture that favours small sources, languages and topics."""
    return mix(documents(spark, data_dir))
