"""Deal documents to shards of equal row counts that keep linked documents together.

Documents with an equal key (here: equal texts) form a group, which has one label, the shard it is meant for.
Groups that share a link (here: a sentence) should be in one shard too. Labels start as a hash of the group and
then move in rounds (balanced label propagation): every link names the label that most of its rows have, and a
group wishes for the label that most of its links name. A shard lets in only as many rows as it has room for: of
the groups that want to enter, a share chosen by hash.

Groups of more than a twentieth of a shard are placed first, the largest into the emptiest shard, and stay there;
those larger than a shard fill neighbouring ones. Rows without copies or links go where room is left.

At the end all documents are numbered by label and the row is cut into equal lengths, so counts differ by one at
most. Each label's groups lie in the middle of its rows, those without links around them, so that a border
between shards seldom cuts a group.

Everything runs on built-in functions. Rounds work on one row per group and link, checkpointed, never on a
group's members or on pairs. The driver holds one number per shard and at most 20 groups per shard.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.config import shared_dir
from cinesift.operators.relational import with_position

ROUNDS = 4
_LARGE_SHARE = 20  # groups of more rows than this part of a shard are placed first
_WIDE = -1  # label of groups larger than a shard


def sentence_links(text: Column, shortest: int = 30) -> Column:
    """Hashes of all different sentences of at least `shortest` characters."""
    long_ones = F.filter(F.split(text, r"[.!?\n]+"), lambda s: F.length(s) >= shortest)
    return F.array_distinct(F.transform(long_ones, lambda s: F.xxhash64(F.trim(s))))


def shared_links(pairs: DataFrame) -> DataFrame:
    """Links that several groups have, from different rows of `group` and `link`: `group`, `link` and `weight`.

    Links of the same groups become one whose weight is their number, so long passages in common cost no more than
    a sentence.
    """
    members = F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("group")), F.bit_xor(F.xxhash64("group", F.lit(1))))
    links = pairs.groupBy("link").agg(F.count("*").alias("groups"), members.alias("members")).where("groups > 1")
    return pairs.join(links, "link").groupBy("group", F.col("members").alias("link")).agg(F.count("*").alias("weight"))


def _unit_hash(*columns: Column | str) -> Column:
    """A number from 0 up to 1 made from the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(1_000_003)) / 1_000_003


def _share_out(at: Column, weights: list[float]) -> Column:
    """The label for a number from 0 up to 1, so that even numbers spread over labels by their weights."""
    total = sum(weights)
    weights, total = (weights, total) if total > 0 else ([1.0] * len(weights), float(len(weights)))
    ends = [F.lit(end / total) for end in accumulate(weights[:-1])]
    return F.size(F.filter(F.array(*ends).cast("array<double>"), lambda end: end <= at))


def _most(group: str, count: Column, label: str, name: str) -> Column:
    """The label with the highest count; equal counts are decided by a hash that differs between groups."""
    return F.max(F.struct(count, F.xxhash64(group, label), label))[label].alias(name)


def place_large(groups: list[tuple[int, int]], shards: int, room: float) -> tuple[dict[int, int], list[float]]:
    """Labels of large groups (id and rows), and how many rows each shard has left."""
    wide = sum(n for _, n in groups if n > room)
    free = [min(room, max(0.0, (s + 1) * room - wide)) for s in range(shards)]
    labels = {}
    for group, n in sorted(groups, key=lambda g: (-g[1], g[0])):
        labels[group] = _WIDE if n > room else free.index(max(free))
        if n <= room:
            free[labels[group]] -= n
    return labels, [max(0.0, f) for f in free]


def _load(groups: DataFrame, label: str, shards: int) -> list[float]:
    found = {r[0]: float(r[1]) for r in groups.groupBy(label).agg(F.sum("n")).collect()}
    return [found.get(s, 0.0) for s in range(shards)]


def _propagate(groups: DataFrame, links: DataFrame, free: list[float], rounds: int) -> DataFrame:
    """Move groups (`group`, `n` rows, `label`, `fixed`) to the labels of those they share a link with. Labels
    take `free` rows each, besides those of fixed groups."""
    for turn in range(rounds):
        tally = links.join(groups, "group").groupBy("link", "label").agg(F.sum("n").alias("n"))
        homes = tally.groupBy("link").agg(_most("link", F.col("n"), "label", "home"))
        votes = links.join(homes, "link").groupBy("group", "home").agg(F.sum("weight").alias("votes"))
        liked = votes.groupBy("group").agg(_most("group", F.col("votes"), "home", "liked"))
        wish = F.when(F.col("fixed"), F.col("label")).otherwise(F.coalesce("liked", "label"))
        wishes = groups.join(liked, "group", "left").select("group", "n", "label", "fixed", wish.alias("wish")).checkpoint()
        movable = wishes.where(~F.col("fixed"))
        stay = _load(movable.where("wish = label"), "wish", len(free))
        enter = _load(movable.where("wish <> label"), "wish", len(free))
        admitted = [max(0.0, f - s) / e if e else 1.0 for f, s, e in zip(free, stay, enter, strict=True)]
        lucky = _unit_hash("group", F.lit(turn)) < F.get(F.array(*map(F.lit, admitted)), F.col("wish"))
        groups = wishes.select("group", "n", F.when(lucky, F.col("wish")).otherwise(F.col("label")).alias("label"), "fixed")
    return groups


def assign_shards(
    docs: DataFrame, id_col: str, key: Column, shards: int, links: Column | None = None, rounds: int = ROUNDS
) -> DataFrame:
    """Every row of `docs` as a struct `row`, with its `shard` (from 0) and `slot` (from 0, without gaps, in
    each shard). Rows with an equal `key` form a group; groups are linked if their arrays `links` of long numbers
    have one in common. Null ids, null links and repeated rows are dealt like any others."""
    spark = docs.sparkSession
    shared_dir(spark)
    group = F.xxhash64(key).alias("group")
    groups = docs.select(group).groupBy("group").agg(F.count("*").alias("n")).checkpoint()
    total = int(groups.agg(F.sum("n")).first()[0] or 0)
    room = total / shards
    is_large = F.col("n") > max(1.0, room / _LARGE_SHARE)
    labels, free = place_large([(r["group"], r["n"]) for r in groups.where(is_large).collect()], shards, room)
    # The first entry keeps the list from being empty; no group has a null id.
    entries = [(None, 0), *labels.items()]
    large = spark.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(g).cast("long").alias("group"), F.lit(s).alias("placed")) for g, s in entries]))
    )

    arrays = F.array().cast("array<bigint>") if links is None else links
    pairs = docs.select(group, F.explode(arrays).alias("link")).distinct().checkpoint()
    shared = shared_links(pairs).checkpoint()
    linked = shared.select("group").distinct().withColumn("linked", F.lit(True))
    start = F.coalesce("placed", _share_out(_unit_hash("group"), free)).alias("label")
    nodes = groups.join(linked, "group", "left").where("n > 1 or linked").join(F.broadcast(large), "group", "left")
    nodes = nodes.select("group", "n", start, F.col("placed").isNotNull().alias("fixed")).where(F.col("label") != _WIDE)
    moved = _propagate(nodes.checkpoint(), shared, free, rounds).where(~F.col("fixed")).checkpoint()
    left = [max(0.0, f - n) for f, n in zip(free, _load(moved, "label", shards), strict=True)]

    rows = docs.select(F.struct("*").alias("row"), group, F.xxhash64(*docs.columns).alias("order"))
    rows = rows.join(F.broadcast(large), "group", "left")
    # Rows of large groups have their label already; a key of their own spreads them over all tasks.
    at = F.when(F.col("placed").isNull(), F.col("group")).otherwise(F.xxhash64("order", F.col(f"row.{id_col}")))
    small = moved.select(F.col("group").alias("at"), "label")
    label = F.coalesce("placed", "label")
    labelled = rows.withColumn("at", at).join(small, "at", "left").select(
        "row",
        F.coalesce(label, _share_out(_unit_hash("order"), left)).alias("label"),
        F.when(label.isNull(), F.pmod("order", F.lit(2)) * 2).otherwise(1).alias("band"),
        "group",
        F.col(f"row.{id_col}").alias("id"),
        "order",
    )
    placed = with_position(labelled, ["label", "band", "group", "id", "order"]).withColumn("at", F.col("position") - 1)
    # Shard s takes the positions from ceil(s * total / shards) on.
    shard = F.expr(f"at * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).select("row", "shard", (F.col("at") - first).alias("slot"))
