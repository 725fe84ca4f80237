"""A trie of all beginnings that conversations share, built by halving depths as in a van Emde Boas layout.

Sequences are cut at half of the greatest depth, the two halves are cut in half
again, and so on down to single turns.  Each cut prefix has a name, a digest of
its turns.  The part above a cut is an upper trie; below each named prefix hangs a
lower one.  Depths are halved alike everywhere, so depth ``d`` lies in a lower part
of level ``k`` where bit ``k`` of ``d - 1`` is set.  This lets all parts of all
levels be built together, by the same few joins however long conversations are.

Totals go upwards in two steps: those of a lower trie are summed at the cut that it
hangs from, and the cut's sum is added to the nodes of the upper trie that lead to
it.  Two nodes of which one leads to the other are parted by one cut only, so every
total is counted once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.ranking import number_rows
from strata.session import materialise
from strata.sources.tables import read_table

#: Turns of one conversation that a window names together; longer ones are named in several parts.
BLOCK_TURNS = 1024
NAME = ["name_1", "name_2"]
NO_ENDS = hashlib.sha256().hexdigest()


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """All turns with their places in their conversations: ``conv_id, place, n_turns, key, chars``.

    ``key`` is a digest of role and text, of which nulls count as empty.  Turns are
    ordered by ``turn``, nulls first, and those of equal number by ``key``.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    turns = materialise(conversations.select(
        "conv_id", "turn", F.substring(digest, 1, 16).alias("key"), F.length(text).cast("long").alias("chars")))
    ranked = number_rows(turns, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("key")])
    firsts = ranked.groupBy("conv_id").agg(F.min("rank").alias("first"), F.count("*").alias("n_turns"))
    return materialise(ranked.join(firsts, "conv_id").select(
        "conv_id", (F.col("rank") - F.col("first") + 1).alias("place"), "n_turns", "key", "chars"))


def with_shared_openings(turns: DataFrame, group: int = 100, most: int = 5) -> DataFrame:
    """Conversations that begin like the first one of their group of ids.

    ``turns`` comes from :func:`numbered_turns`.  Conversation ``c`` gets the first
    ``crc32(c) % (most + 1)`` turns of conversation ``c - c % group`` in place of as
    many of its own.  Returns ``conv_id, depth, length, key, chars`` for each turn,
    where ``length`` is the conversation's number of turns; one without any gives a
    row of depth 0.
    """
    conversations = turns.where("place = 1").select(
        "conv_id", "n_turns", (F.col("conv_id") - F.col("conv_id") % group).alias("opening"),
        (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)).alias("taken"))
    sources = conversations.where("conv_id = opening").select("opening", F.col("n_turns").alias("available"))
    plans = materialise(conversations.join(sources, "opening", "left").select(
        "conv_id", "opening", "taken", F.least("taken", F.coalesce("available", F.lit(0))).alias("given"),
        F.greatest(F.col("n_turns") - F.col("taken"), F.lit(0)).alias("kept"))).withColumn(
        "length", F.col("given") + F.col("kept"))
    own = turns.join(plans, "conv_id").where("place > taken").select(
        "conv_id", (F.col("place") - F.col("taken") + F.col("given")).alias("depth"), "length", "key", "chars")
    openings = turns.where((F.col("conv_id") % group == 0) & (F.col("place") <= most)).select(
        F.col("conv_id").alias("opening"), F.col("place").alias("depth"), "key", "chars")
    taken = openings.join(plans, "opening").where("depth <= given").select(
        "conv_id", "depth", "length", "key", "chars")
    empty = plans.where("length = 0").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), "length", F.lit(None).cast("binary").alias("key"),
        F.lit(0).cast("long").alias("chars"))
    return own.unionByName(taken).unionByName(empty)


def named_prefixes(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Adds to each turn the name of the prefix that ends with it, and of the one before (``above_...``).

    A name combines the digests of all turns up to there, each taken with its depth.
    """
    rows = turns.withColumn("block", F.floor((F.col("depth") - 1) / block_turns)).withColumns(
        {f"own_{i}": F.xxhash64(F.lit(i), "key", "depth") for i in (1, 2)})
    within = Window.partitionBy("conv_id", "block").orderBy("depth")
    rows = rows.withColumns({f"name_{i}": F.bit_xor(f"own_{i}").over(within) for i in (1, 2)})
    if turns.agg(F.max("depth")).first()[0] > block_turns:
        ends = materialise(rows.where(F.col("depth") % block_turns == 0).select(
            "conv_id", (F.col("block") + 1).alias("block"), *NAME))
        earlier = Window.partitionBy("conv_id").orderBy("block")
        ends = ends.select("conv_id", "block", *(F.bit_xor(n).over(earlier).alias(f"earlier_{n}") for n in NAME))
        rows = rows.join(ends, ["conv_id", "block"], "left").withColumns(
            {n: F.col(n).bitwiseXOR(F.coalesce(f"earlier_{n}", F.lit(0))) for n in NAME})
    return rows.select("conv_id", "depth", "length", "chars", *NAME,
                       *(F.col(f"name_{i}").bitwiseXOR(F.col(f"own_{i}")).alias(f"above_{i}") for i in (1, 2)))


def _cuts_above(levels: int) -> Column:
    """The cuts that depth ``depth`` hangs from, at most one for each level."""
    parts = [F.shiftright(F.col("depth") - 1, k) for k in range(levels)]
    return F.explode(F.array_compact(F.array(*(
        F.when(part % 2 == 1, F.shiftleft(part, k)) for k, part in enumerate(parts)))))


def _cuts_below(levels: int) -> Column:
    """The cuts that depth ``depth`` leads to in a conversation of ``length`` turns, at most one for each level."""
    parts = [F.shiftright(F.col("depth") - 1, k) for k in range(levels)]
    cuts = [(part, F.shiftleft(part + 1, k)) for k, part in enumerate(parts)]
    return F.explode(F.array_compact(F.array(*(
        F.when((part % 2 == 0) & (cut <= F.col("length")), cut) for part, cut in cuts))))


def ending_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids that end at each node: ``depth, name_1, name_2, ends_sha256``.

    The ids of a node are hashed in order as they stream by, so a node at which very
    many conversations end needs no more memory than any other.
    """
    key = ["depth", *NAME]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            *columns, ids = (column.to_pylist() for column in batch.columns)
            for current, conv_id in zip(zip(*columns), ids):
                if current == node:
                    digest.update(b",%d" % conv_id)
                    continue
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = current, hashlib.sha256(b"%d" % conv_id)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*key, "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, digest.hexdigest())],
                                             [*key, "ends_sha256"])

    return ends.select(*key, "conv_id").repartition(*key).sortWithinPartitions(*key, "conv_id").mapInArrow(
        run, "depth long, name_1 long, name_2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """All distinct beginnings of conversations, with what their subtrees hold.

    ``turns`` has ``conv_id, depth, length, key, chars`` as :func:`with_shared_openings`
    returns it; depths count from 1 without gaps, and a conversation without turns
    has one row of depth 0.  The root stands for the empty beginning.  Returns
    ``conv_id`` (the smallest that begins so), ``depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens, ends_sha256``.  An empty table gives no rows.
    """
    turns = materialise(turns)
    every = turns.where("depth = length").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                    F.max("depth").alias("deepest")).first()
    if not every.n_convs:
        return turns.sparkSession.createDataFrame(
            [], "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                "saved_tokens long, ends_sha256 string")
    above = ["above_1", "above_2"]
    paths = materialise(named_prefixes(turns.where("depth > 0"), block_turns))
    nodes = paths.groupBy("depth", *NAME).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        (F.max("chars") * (F.count("*") - 1)).alias("saved"), *(F.max(a).alias(a) for a in above))
    nodes = materialise(nodes)
    parents = nodes.groupBy((F.col("depth") - 1).alias("depth"), *(F.col(a).alias(n) for a, n in zip(above, NAME))).agg(
        F.count("*").alias("n_children"))
    nodes = materialise(nodes.join(parents, ["depth", *NAME], "left").fillna(0, ["n_children"]).withColumn(
        "leaves", (F.col("n_children") == 0).cast("long")))

    levels = max(1, int(every.deepest).bit_length())
    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    at_cuts = nodes.select("conv_id", "leaves", "saved", _cuts_above(levels).alias("cut")).groupBy(
        "conv_id", "cut").agg(*sums)
    hanging = at_cuts.join(paths.select("conv_id", F.col("depth").alias("cut"), *NAME), ["conv_id", "cut"]).groupBy(
        F.col("cut").alias("depth"), *NAME).agg(*sums)
    # a cut is known by its smallest conversation, whose path leads through the upper trie
    hanging = hanging.join(nodes.select("depth", *NAME, "conv_id"), ["depth", *NAME]).select(
        "conv_id", F.col("depth").alias("cut"), "leaves", "saved")
    leading = paths.select("conv_id", "depth", *NAME, _cuts_below(levels).alias("cut"))
    grafted = leading.join(hanging, ["conv_id", "cut"]).groupBy("depth", *NAME).agg(
        F.sum("leaves").alias("leaves_below"), F.sum("saved").alias("saved_below"))

    whole = nodes.agg(F.coalesce(F.sum("leaves"), F.lit(1)).alias("leaves_below"),
                      F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_below"),
                      F.count(F.when(F.col("depth") == 1, 1)).alias("n_children"))
    zero = F.lit(0).cast("long")
    root = whole.select(
        zero.alias("depth"), *(zero.alias(n) for n in NAME), F.lit(every.conv_id).cast("long").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"), F.lit(every.n_convs).cast("long").alias("n_convs"),
        "n_children", F.col("leaves_below").alias("n_leaves"), F.col("saved_below").alias("saved_tokens"))
    holders = nodes.select((F.col("depth") + 1).alias("depth"), *(F.col(n).alias(a) for n, a in zip(NAME, above)),
                           F.col("conv_id").alias("holder"))
    inner = nodes.join(grafted, ["depth", *NAME], "left").join(holders, ["depth", *above], "left").select(
        "depth", *NAME, "conv_id", F.coalesce("holder", F.lit(every.conv_id)).alias("parent_conv_id"), "n_convs",
        "n_children", (F.col("leaves") + F.coalesce("leaves_below", zero)).alias("n_leaves"),
        (F.col("saved") + F.coalesce("saved_below", zero)).alias("saved_tokens"))
    ends = paths.where("depth = length").select("depth", *NAME, "conv_id").unionByName(
        turns.where("depth = 0").select("depth", *(zero.alias(n) for n in NAME), "conv_id"))
    return inner.unionByName(root).join(ending_digests(ends), ["depth", *NAME], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The trie of all conversations, each opening like the first one of its hundred ids."""
    return prefix_trie(with_shared_openings(numbered_turns(read_table(spark, root, "conversations"))))
