"""Finding sets that overlap, such as the audiences of tracks or the repertoires of listeners.

Both searches take ``members``, with one row for each different ``set_id`` and ``item``, and both
are exact. Pairing up all sets that hold an item would take time quadratic in its frequency, so each
has its own way of doing without the pairs of frequent items.
"""

import math
from functools import partial
from itertools import permutations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playcounts.operators import overlaps
from playcounts.operators.lookup import Lookup
from playcounts.operators.ranking import enumerate_rows, top_rows
from playcounts.session import get_shuffle_partitions
from playcounts.storage.scratch import materialize, materialize_and_sum, release

# The tasks take their code with them, so executors do not need this package.
cloudpickle.register_pickle_by_value(overlaps)

# An item in more sets than this is frequent.
FREQUENT_ITEM_THRESHOLD = 1_000

# A set's frequent items travel with it as its signature. This only bounds the size of that array:
# a set with even more has the least frequent of them matched like any other item.
SIGNATURE_SIZE = 1_000

# A set with more items than this is large: the lists of all its items never meet in one task.
LARGE_SET = 20_000

# For so many of the most frequent items, a set's code tells whether it holds them.
_MASKED_ITEMS = 4

_MEMBERS_PER_TASK = 1_000_000
_MATCHES_PER_BLOCK = 200_000_000

_TILE_SIDE = 512
_MATCHES_PER_TASK = 8_000_000
_MAX_TASKS = 100_000


def jaccard(shared: Column, size: Column, other_size: Column) -> Column:
    """The items in both sets, divided by those in either."""
    return shared / (size + other_size - shared)


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """An inner join for keys that are frequent on both sides. Rows must not repeat.

    A key's matches are cut into tiles of bounded size, which go to different tasks. The number of
    tasks follows the size of the result, as adaptive execution would only see that of the input.
    """
    sides = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    lefts = F.count_if("is_left")
    rights = F.count_if(~F.col("is_left"))
    shapes = sides.groupBy(key).agg(
        F.ceil(lefts / _TILE_SIDE).alias("tile_rows"),
        F.ceil(rights / _TILE_SIDE).alias("tile_columns"),
        (lefts.cast("double") * rights).alias("matches"),
    )
    grid = Lookup(shapes.filter(F.col("matches") > 0), key, weight="matches")
    needed = min(math.ceil(grid.total_weight / _MATCHES_PER_TASK), _MAX_TASKS)
    tile = [key, "tile_row", "tile_column"]

    def lay_out(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (
            grid.join(rows)
            .select(
                *rows.columns,
                F.pmod(F.xxhash64(*rows.columns), F.col(f"{own}s")).alias(own),
                F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other),
            )
            .repartition(max(needed, get_shuffle_partitions(rows.sparkSession)), *tile)
        )

    across = lay_out(left, "tile_row", "tile_column")
    down = lay_out(right, "tile_column", "tile_row")
    return across.join(down.hint("merge"), tile).drop("tile_row", "tile_column")


def find_top_k_similar_sets(
    members: DataFrame,
    count: int,
    min_shared: int,
    frequent: int = FREQUENT_ITEM_THRESHOLD,
) -> DataFrame:
    """For each set, the ``count`` sets most like it among those that share ``min_shared`` items.

    Gives ``set_id``, ``position``, ``other_id``, ``shared`` and ``jaccard``; ties go by id.

    Every set carries its frequent items as a signature. What two sets have in common there
    is read off the signatures, so only their other items have to be matched. Nearly all of that is
    done by ``_pairs_in_blocks``; a join takes the pairs of two large sets, and the frequent items
    that a signature has no room for. Sets that meet through signatures alone are covered by
    ``_pairs_by_signature``.
    """
    members = materialize(members)
    frequent_items = Lookup(
        members.groupBy("item")
        .agg(F.count("*").alias("frequency"))
        .filter(F.col("frequency") > frequent)
        .withColumn("item_no", F.monotonically_increasing_id()),
        "item",
        weight="frequency",
    )
    sets = Lookup(
        _build_set_metadata(members, frequent_items, min_shared),
        "set_id",
        weight="size",
    )
    held = frequent_items.join(members, "left")
    is_frequent = F.col("item_no").isNotNull()
    coded = sets.join(held.filter(~is_frequent), columns={"code": "code"}).select(
        "item", "code"
    )
    lists, matches = _build_inverted_index(coded, sets)
    coding = _build_set_encoding(sets, matches)
    pairs = _find_candidates_by_block(lists, coding, count, min_shared).withColumn(
        "joined", F.lit(0)
    )

    left_over = (
        lists.select("item", F.explode("codes").alias("code"))
        .filter(F.col("code") >= coding.first_large)
        .withColumn("is_signed", F.lit(False))
    )
    if overflows := frequent_items.key_count > SIGNATURE_SIZE:
        is_signed = F.array_contains("signature", F.col("item_no"))
        of_frequent = sets.join(held.filter(is_frequent)).select(
            "item", "code", is_signed
        )
        left_over = left_over.union(of_frequent)
    if overflows or sets.key_count - coding.first_large > 1:
        # The join measures both its sides before it reads them.
        left_over = materialize(left_over)
        pairs = pairs.unionByName(
            _find_candidates_by_items(left_over), allowMissingColumns=True
        )
    if frequent_items.key_count >= min_shared:
        by_signature = _find_candidates_by_signature(sets.table, count, min_shared)
        pairs = pairs.unionByName(by_signature, allowMissingColumns=True)
    # A pair that its blocks ruled out may come back with too low a count, and loses all the more.
    matched = F.zeroifnull(F.max("matched")) + F.zeroifnull(F.max("joined"))
    pairs = pairs.groupBy("code", "other_code").agg(matched.alias("matched"))

    own = {name: name for name in ("set_id", "size", "signature")}
    other = {name: f"other_{name}" for name in ("code", "size", "signature")}
    described = sets.join(materialize(pairs), columns=own, on="code")
    release(members, lists, left_over)
    frequent_items.release()
    described = sets.join(described, columns=other | {"set_id": "other_id"}, on="code")
    signed_by_both = F.array_size(F.array_intersect("signature", "other_signature"))
    both_ways = [
        F.struct(F.col(one).alias("set_id"), F.col(two).alias("other_id"))
        for one, two in permutations(["set_id", "other_id"])
    ]
    likeness = jaccard(F.col("shared"), F.col("size"), F.col("other_size")).alias(
        "jaccard"
    )
    scored = (
        described.withColumn("shared", F.col("matched") + signed_by_both)
        .filter(F.col("shared") >= min_shared)
        .select(F.inline(F.array(*both_ways)), "shared", likeness)
    )
    nearest = top_rows(
        scored, [F.desc("jaccard"), F.asc("other_id")], count, per=["set_id"]
    )
    return nearest.select("set_id", "position", "other_id", "shared", "jaccard")


def _build_set_metadata(
    members: DataFrame, frequent_items: Lookup, min_size: int
) -> DataFrame:
    """Each set's ``size``, ``signature`` and a number, ``code``, that stands in for its id.

    Codes count from 0 in the order of ``size``, ``mask`` and ``rest``; see ``overlaps.Coding``.
    """
    most_frequent = [F.desc("frequency"), F.asc("item_no")]
    rarest_first = F.sort_array(F.collect_list(F.struct("frequency", "item_no")))[
        "item_no"
    ]
    signatures = (
        top_rows(
            frequent_items.join(members), most_frequent, SIGNATURE_SIZE, per=["set_id"]
        )
        .groupBy("set_id")
        .agg(rarest_first.alias("signature"))
    )
    leaders = frequent_items.table.orderBy(most_frequent).take(
        min(_MASKED_ITEMS, SIGNATURE_SIZE)
    )
    bits = (
        F.array_contains("signature", leader.item_no).cast("int") * 2**place
        for place, leader in enumerate(leaders)
    )
    signed = F.array_size("signature")
    frequent_at_most = F.when(signed < SIGNATURE_SIZE, signed).otherwise(F.col("size"))
    unmasked = frequent_at_most - F.bit_count("mask")
    # Rounding up to a power of two keeps the different values few.
    rest = F.when(
        unmasked > 0, F.pow(2, F.ceil(F.log2(unmasked))).cast("bigint")
    ).otherwise(0)
    described = materialize(
        members.groupBy("set_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
        .join(signatures, "set_id", "left")
        .withColumn("signature", F.coalesce("signature", F.array()))
        .withColumn("mask", sum(bits, F.lit(0)))
        .withColumn("rest", rest)
    )
    in_order = described.orderBy("size", "mask", "rest", "set_id")
    return enumerate_rows(in_order).withColumnRenamed("row_no", "code")


def _ordered_pair_columns() -> list[Column]:
    codes = ("code", "other_code")
    return [F.least(*codes).alias("code"), F.greatest(*codes).alias("other_code")]


def _build_inverted_index(coded: DataFrame, sets: Lookup) -> tuple[DataFrame, float]:
    """Each ``item`` that several sets hold with their ``codes``, and the matches in all lists."""
    cores = coded.sparkSession.sparkContext.defaultParallelism
    length = F.array_size("codes").cast("double")
    return materialize_and_sum(
        coded.repartition(
            max(math.ceil(sets.total_weight / _MEMBERS_PER_TASK), cores), "item"
        )
        .groupBy("item")
        .agg(F.collect_list("code").alias("codes"))
        .filter(length > 1),
        length * length,
    )


def _build_set_encoding(sets: Lookup, matches: float) -> overlaps.SetEncoding:
    """What the sets' codes stand for, and the number of blocks that so many matches take.

    Sizes that add up to n take fewer than sqrt(2n) different values, so the table from which tasks
    read the size of a code stays small.
    """
    cores = sets.table.sparkSession.sparkContext.defaultParallelism
    runs = sets.table.groupBy("size", "mask", "rest").agg(F.min("code").alias("first"))
    runs = runs.toArrow().sort_by("first")
    runs = {name: runs[name].to_numpy() for name in runs.column_names}
    return overlaps.SetEncoding(
        **runs,
        first_large=int(
            min(runs["first"][runs["size"] > LARGE_SET], default=sets.key_count)
        ),
        blocks=max(math.ceil(matches / _MATCHES_PER_BLOCK), cores),
        code_bytes=max(math.ceil(sets.key_count.bit_length() / 8), 1),
    )


def _find_candidates_by_block(
    lists: DataFrame, coding: overlaps.SetEncoding, count: int, min_shared: int
) -> DataFrame:
    """The pairs that can be among the nearest, with the ``matched`` items that are not frequent.

    Matches far outnumber members, so they are never shuffled. Each block of sets gets the list of
    every item that one of them holds, counts their matches and drops the pairs that cannot win.
    """
    deal = partial(overlaps.deal_lists, coding=coding)
    match = partial(
        overlaps.contenders, coding=coding, count=count, min_shared=min_shared
    )
    return materialize(
        lists.select("codes")
        .mapInArrow(deal, "block INT, lengths BINARY, codes BINARY")
        .repartitionById(coding.blocks, "block")
        .mapInArrow(match, "code BIGINT, other_code BIGINT, matched BIGINT")
        .select(*_ordered_pair_columns(), "matched")
    )


def _find_candidates_by_items(coded: DataFrame) -> DataFrame:
    """Pairs of sets, with the number of ``joined`` items that are not in both their signatures."""
    unsigned = coded.filter(~F.col("is_signed")).drop("is_signed")
    others = coded.withColumnRenamed("code", "other_code")
    return (
        tiled_join(unsigned, others, "item")
        .filter(F.col("is_signed") | (F.col("code") < F.col("other_code")))
        .groupBy(_ordered_pair_columns())
        .agg(F.count("*").alias("joined"))
    )


def _find_candidates_by_signature(
    sets: DataFrame, count: int, min_shared: int
) -> DataFrame:
    """The pairs that can be among the nearest without sharing anything but signed items.

    Sets with the same signature form a class. They all share equally much with a given set, and the
    smaller ones are more like it, so only a class's ``count`` smallest matter, plus one in case the
    set is among them. For the same reason only that many classes matter, ranked by their smallest
    set. Sets of one class and size have the same such neighbours, which are found once for all.
    """
    wanted = count + 1
    smallest_first = [F.asc("size"), F.asc("set_id")]
    signed = sets.filter(F.array_size("signature") >= min_shared)
    classes = Lookup(
        signed.groupBy("signature")
        .agg(
            F.min(F.struct("size", "set_id", "code")).alias("head"),
            F.count("*").alias("sets"),
        )
        .select(
            "signature",
            "sets",
            "head.size",
            "head.set_id",
            F.col("head.code").alias("class"),
        ),
        "signature",
        weight="sets",
    )
    members = materialize(
        classes.join(signed, columns={"class": "class"}).drop("signature")
    )
    kinds = members.groupBy("class", "size").agg(
        F.min("code").alias("kind"), F.count("*").alias("sets")
    )
    leaders = top_rows(members, smallest_first, wanted, per=["class"]).select(
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("class", "size", "set_id", "code")
        )
    )

    def nearest(rows: DataFrame) -> DataFrame:
        likeness = jaccard(F.col("shared"), F.col("size"), F.col("other_size"))
        order = [F.desc("likeness"), F.asc("other_set_id")]
        return materialize(
            top_rows(rows.withColumn("likeness", likeness), order, wanted, ["kind"])
        )

    near_classes = nearest(
        tiled_join(kinds, _find_overlapping_classes(classes.table, min_shared), "class")
    )
    reach = near_classes.select("kind", "shared", "size", "other_class")
    near_sets = nearest(tiled_join(reach, leaders, "other_class"))
    neighbours = near_sets.groupBy("kind").agg(
        F.collect_list("other_code").alias("others")
    )
    name = F.array("class", "size").alias("name")
    return (
        Lookup(
            kinds.join(neighbours, "kind").select(name, "others", "sets"),
            "name",
            "sets",
        )
        .join(members.select(name, "code"))
        .select("code", F.explode("others").alias("other_code"))
        .filter(F.col("code") != F.col("other_code"))
        .select(*_ordered_pair_columns(), F.lit(0).alias("matched"))
    )


def _find_overlapping_classes(classes: DataFrame, min_shared: int) -> DataFrame:
    """Each ``class`` with every class, itself too, that has ``shared`` enough of its signature."""
    # Two signatures with enough in common have something in common this early, among rarer items.
    early = F.slice("signature", 1, F.array_size("signature") - min_shared + 1)
    described = ("class", "signature", "size", "set_id")
    entries = classes.select(F.explode(early).alias("item_no"), *described)
    others = entries.withColumnsRenamed({name: f"other_{name}" for name in described})
    common = F.array_intersect("signature", "other_signature")
    return materialize(
        tiled_join(entries.drop("size", "set_id"), others, "item_no")
        .filter(common[0] == F.col("item_no"))
        .withColumn("shared", F.array_size(common))
        .filter(F.col("shared") >= min_shared)
        .select("class", "shared", "other_class", "other_size", "other_set_id")
    )


def find_similar_pairs(
    members: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """All pairs of sets, each of ``min_size`` items or more, with at least that Jaccard index.

    Gives ``set_id`` before ``other_id``, ``shared`` and ``jaccard``.

    This is prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): sets that are so alike must
    share one of their rarer items, so only those are matched by a join. The number of matches rules
    out nearly all chance meetings, and the common items are checked for the few pairs left.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    members = materialize(members)
    frequencies = members.groupBy("item").agg(F.count("*").alias("frequency"))
    rated = Lookup(frequencies, "item", weight="frequency").join(members)
    sets = Lookup(
        _compute_frequency_cutoffs(rated, threshold, min_size), "set_id", weight="size"
    )
    shareable = materialize(sets.join(rated.filter(F.col("frequency") > 1)))
    is_rare = F.col("frequency") <= F.col("cutoff")

    candidates = materialize(
        _find_candidates_by_rare_items(shareable.filter(is_rare), threshold)
    )
    pair = ["set_id", "other_id"]
    common = shareable.filter(~is_rare).select("set_id", "item")
    common_matches = (
        tiled_join(candidates.select(pair), common, "set_id")
        .join(
            shareable.select(F.col("set_id").alias("other_id"), "item"),
            ["other_id", "item"],
        )
        .groupBy(pair)
        .count()
    )
    shared = F.col("matched") + F.zeroifnull("count")
    return (
        candidates.join(common_matches, pair, "left")
        .select(
            F.least(*pair).alias("set_id"),
            F.greatest(*pair).alias("other_id"),
            shared.alias("shared"),
            jaccard(shared, F.col("size"), F.col("other_size")).alias("jaccard"),
        )
        .filter(F.col("jaccard") >= threshold)
    )


def _compute_frequency_cutoffs(
    rated: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Each set's ``size``, and the ``cutoff`` frequency up to which its items count as rare.

    The ``common`` items above it are too few to reach the threshold on their own. The cutoff comes
    from a histogram of frequencies, so a huge set is never sorted.
    """
    whole_set = Window.partitionBy("set_id")
    size = F.sum("count").over(whole_set)
    common = size - F.sum("count").over(whole_set.orderBy("frequency"))
    return (
        rated.groupBy("set_id", "frequency")
        .count()
        .withColumns({"size": size, "common": common})
        .filter(
            (F.col("size") >= min_size) & (F.col("common") / F.col("size") < threshold)
        )
        .groupBy("set_id", "size")
        .agg(F.min("frequency").alias("cutoff"), F.max("common").alias("common"))
    )


def _find_candidates_by_rare_items(rare: DataFrame, threshold: float) -> DataFrame:
    """The pairs that could still reach the threshold, with the number of rare items they share.

    The set with the lower cutoff comes first. Whatever else they share is among its common items.
    """
    other = {"set_id": "other_id", "size": "other_size", "cutoff": "other_cutoff"}
    size = F.col("size")
    other_size = F.col("other_size")
    comes_first = (F.col("cutoff") < F.col("other_cutoff")) | (
        (F.col("cutoff") == F.col("other_cutoff"))
        & (F.col("set_id") < F.col("other_id"))
    )
    others = rare.select("item", *other).withColumnsRenamed(other)
    return (
        tiled_join(rare.drop("frequency"), others, "item")
        .filter(
            comes_first
            & (jaccard(F.least(size, other_size), size, other_size) >= threshold)
        )
        .groupBy("set_id", "other_id", "size", "other_size", "common")
        .agg(F.count("*").alias("matched"))
        .filter(
            jaccard(F.col("matched") + F.col("common"), size, other_size) >= threshold
        )
    )
