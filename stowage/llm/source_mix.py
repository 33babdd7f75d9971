"""Mix documents of many sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order.  A document's virtual
finish time is the number of words its source has queued up to its end, divided
by the source's target, so all sources reach their targets at time 1.  The
documents of all sources are then sorted by finish time, and the mix ends where
its budget of words is used up.  A source whose target exceeds its size queues
its documents again.  Long documents queue in pieces, as packets do, so a source
misses its target by less than one piece, however long its documents are.

All steps are DataFrame expressions.  Sums along the queues run over sorted
ranges, so a source that holds most of the documents is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm.ordering import running_total

WORDS = r"[^\x20\x09-\x0D]+"


def deal_weights(sources: DataFrame, pattern: Sequence[int]) -> DataFrame:
    """``sources`` with ``weight``: the numbers of ``pattern`` in turn, by ``source`` (null last)."""
    ranked = running_total(sources.withColumn("_one", F.lit(1)), [F.col("source").asc_nulls_last()], "_one", "_rank")
    weights = F.array(*(F.lit(w) for w in pattern))
    return ranked.select(*sources.columns, F.get(weights, (F.col("_rank") % len(pattern)).cast("int")).alias("weight"))


def share_budget(sources: DataFrame, budget: int, most_copies: int) -> DataFrame:
    """``sources`` (with ``source_size`` and ``weight``) with ``target``, its words in the mix.

    Targets are in proportion to the positive weights, but stop at
    ``most_copies`` times a source's size; the other sources share what that
    leaves, again by weight.
    """
    # In order of most words per weight, the sources that reach their limit come first.  If all
    # before a source do, it and the later ones get `level` words per weight; the true level is the highest.
    most = F.col("source_size") * most_copies
    order = [most / F.col("weight"), F.col("source").asc_nulls_last()]
    ranked = running_total(sources.withColumn("_most", most), order, "_most", "_full")
    ranked = running_total(ranked, order, "weight", "_served")
    weights = sources.agg(F.sum("weight")).first()[0] or 0
    level = (F.lit(budget) - F.col("_full")) / (F.lit(weights) - F.col("_served"))
    highest = ranked.agg(F.max(level)).first()[0] or 0.0
    return ranked.select(*sources.columns, F.least(F.col("_most").cast("double"), F.lit(highest) * F.col("weight"))
                         .alias("target"))


def _pieces(piece_words: int) -> Column:
    """Pieces of a document and its copies that begin before time 1, as (finish, at, copy, piece, words)."""
    size, target = F.col("size"), F.col("target")
    copies = F.ceil((target - F.col("queued")) / F.col("source_size"))
    number = F.ceil(size / F.lit(piece_words))

    def piece(copy: Column, i: Column) -> Column:
        words = F.least(size - i * piece_words, F.lit(piece_words).cast("long"))
        end = copy * F.col("source_size") + F.col("queued") + i * piece_words + words
        return F.struct((end / target).alias("finish"), F.col("at"), copy.alias("copy"), i.alias("piece"), words.alias("words"))

    every = F.flatten(F.transform(F.sequence(F.lit(0), copies - 1), lambda copy: F.transform(
        F.sequence(F.lit(0), number - 1), lambda i: piece(copy, i))))
    begun = F.filter(every, lambda p: p["finish"] * target - p["words"] < target)
    return F.when((size > 0) & (copies > 0), begun)


def mix_sources(docs: DataFrame, pattern: Sequence[int], share: float = 1.0, most_copies: int = 3,
                piece_words: int = 100, seed: int = 0) -> DataFrame:
    """How many words of every document a mix of the sources takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  The mix has ``share`` times the words of all documents, and takes
    none more than ``most_copies`` times.  ``pattern`` gives the sources'
    weights in turn, in code point order; documents without a source form one
    of their own, the last.

    Returns for every row ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target`` (words of the source in the mix), ``taken``
    (words taken, repeats counted) and ``finish``, the virtual time at which the
    document is first served: sorted by it, the documents are in the order of the
    mix.  A null or blank text has size 0, ``taken`` 0 and a null ``finish``.
    Repeated rows queue one by one.  The order depends on ``doc_id``, size and
    ``seed`` only, so a rerun takes the same words.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORDS)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size"))
    shuffled = F.xxhash64("doc_id", "size", F.lit(seed))
    queue = running_total(sized, [F.col("source").asc_nulls_last(), shuffled, F.col("doc_id"), F.col("size")],
                          "size", "at")
    sources = queue.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("at").alias("first"))
    budget = int(share * (sources.agg(F.sum("source_size")).first()[0] or 0))
    sources = share_budget(deal_weights(sources, pattern), budget, most_copies).withColumnRenamed("source", "of")
    queue = (queue.join(sources, F.col("source").eqNullSafe(F.col("of")))
             .withColumn("queued", F.col("at") - F.col("first")).withColumn("pieces", _pieces(piece_words)))
    served = running_total(queue.select(F.explode("pieces").alias("p")).select("p.*"),
                           [F.col(c) for c in ("finish", "at", "copy", "piece")], "words", "before")
    # The piece with which the budget is used up; all pieces before it are taken whole.
    last = served.where((F.col("before") < budget) & (F.col("before") + F.col("words") >= budget)).first()
    taken = F.lit(0)
    if last is None:
        taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["words"])
    else:
        rank = lambda p: F.struct(p["finish"], p["at"], p["copy"], p["piece"])
        end = F.struct(F.lit(last.finish), F.lit(last["at"]).cast("long"), F.lit(last.copy).cast("long"),
                       F.lit(last.piece).cast("long"))
        taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + F.when(rank(p) < end, p["words"])
                            .when(rank(p) == end, F.lit(budget - last.before)).otherwise(0))
    return queue.select("doc_id", "source", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken"),
                        F.get("pieces", F.lit(0))["finish"].alias("finish"))
