"""Item neighbours: which items the same users rate alike.

The similarity of two items sums over their common users, so the work is the
pairs of items each user rated.  Those pairs are never rows of a table: items
are dealt over blocks, every user's ratings go once to each block that has one
of the user's items, and a task adds up the pairs of its block's items, one item
at a time.  It returns only what is asked of an item, such as its best
neighbours.

An item with more ratings beside it than a task should hold is split: its users
are dealt over several blocks, whose sums are added afterwards.

The pairs of one user grow with the square of the user's items.  Ratings lie on a
scale, though, so the few users with very many items give most of them the same
ratings.  A task groups the items by those ratings and adds up the pairs of these
users once per group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.session import materialize, ship_library

BLOCK_RATINGS = 2**23  # ratings that a task holds, about
BLOCKS = 64  # so many at least, where there is work for them
LONG_ROW = 1000  # a longer list of one user is mostly shared by the items of a block
STEP_PAIRS = 2**20  # pairs added up at a time
GROUPED_ITEMS = 8  # ratings per group of items at least, or a user's items are not grouped
LOOKUP = 8  # looking up one item in a user's list costs as much as adding up so many pairs, about
SUMS = ("n", "s", "aa", "bb")
SUMS_SCHEMA = "a int, b int, n double, s double, aa double, bb double"


def centred_ratings(ratings: DataFrame) -> DataFrame:
    """``(userId, movieId, d, n_items)``: mean rating per pair minus the user's mean over its movies."""
    usable = ratings.filter(F.col("rating").isNotNull() & ~F.isnan("rating"))
    per_pair = usable.groupBy("userId", "movieId").agg(F.avg("rating").alias("r"))
    per_user = per_pair.groupBy("userId").agg(F.avg("r").alias("mean"), F.count(F.lit(1)).alias("n_items"))
    return per_pair.join(per_user, "userId").select(
        "userId", "movieId", (F.col("r") - F.col("mean")).alias("d"), "n_items")


@dataclass
class _Dealt:
    """Users' ratings by block.  Items are numbered in the order of their ids.

    ``users`` has ``(userId, item, d, asked, blocks)``, all but the first lists.
    An item belongs to ``parts`` blocks from ``first`` on; blocks from ``whole``
    on hold parts of split items.
    """

    users: DataFrame
    items: DataFrame
    first: np.ndarray
    parts: np.ndarray
    whole: int


def _deal(left: DataFrame, wanted: DataFrame | None = None, block_ratings: int = BLOCK_RATINGS) -> _Dealt:
    """Deal the items of ``left`` over blocks; ``wanted`` pairs are asked for in the block of their item."""
    spark = left.sparkSession
    left = left.dropna(subset=["userId", "movieId", "d"])
    weights = left.groupBy("movieId").agg(F.sum(F.least("n_items", F.lit(LONG_ROW))).alias("weight")) \
        .toArrow().sort_by("movieId")
    weight = weights.column("weight").to_numpy()
    parts = np.maximum(1, -(-weight // block_ratings))
    size = max(1, min(block_ratings, int(weight.sum()) // BLOCKS))
    before = np.cumsum(np.where(parts == 1, weight, 0)) // size
    whole = int(before.max(initial=0)) + 1
    split = np.where(parts > 1, parts, 0)
    first = np.where(parts > 1, whole + np.cumsum(split) - split, before)
    items = materialize(spark.createDataFrame(pa.table({
        "movieId": weights.column("movieId"), "item": np.arange(len(first), dtype=np.int32),
        "first": first.astype(np.int32), "parts": parts.astype(np.int32)})), "items")
    block = (F.col("first") + F.pmod(F.xxhash64("userId"), F.col("parts"))).cast("int")
    users = left.join(items, "movieId").groupBy("userId").agg(
        F.collect_list(F.struct("item", "d")).alias("rated"), F.collect_set(block).alias("blocks"))
    asked, blocks = F.array().cast("array<int>"), F.col("blocks")
    if wanted is not None:
        users = users.join(wanted.join(items.filter("parts = 1"), "movieId").groupBy("userId").agg(
            F.collect_set("item").alias("asked"), F.collect_set("first").alias("more")), "userId", "left")
        asked, blocks = F.coalesce("asked", asked), F.array_union("blocks", F.coalesce("more", asked))
    packed = users.select("userId", F.col("rated.item").alias("item"), F.col("rated.d").alias("d"),
                          asked.alias("asked"), blocks.alias("blocks"))
    return _Dealt(materialize(packed, "rated-by-user"), items, first, parts, whole)


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, and the length of each list."""
    lists = column.combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of each range, range after range."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class _Groups:
    """Items grouped by the ratings that the users with the longest lists gave them.

    ``users`` are those whose ratings leave few groups.  An item's sums over
    them are the same for all items of a group.
    """

    def __init__(self, item: np.ndarray, d: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n_items: int):
        self.of, count, held = np.zeros(n_items, np.int64), 1, 0
        lists = []
        for user in np.argsort(-lengths, kind="stable"):
            if lengths[user] <= LONG_ROW:
                break
            at = slice(starts[user], starts[user] + lengths[user])
            values, value = np.unique(d[at], return_inverse=True)
            found, group = np.unique(self.of[item[at]] * len(values) + value, return_inverse=True)
            held += lengths[user]
            if (count + len(found)) * GROUPED_ITEMS > held:
                break
            self.of[item[at]] = count + group
            used = np.bincount(self.of) > 0
            self.of, count = (np.cumsum(used) - 1)[self.of], np.count_nonzero(used)
            lists.append((user, at))
        self.users = np.array([user for user, _ in lists], np.int64)
        self._rated, self._d = np.zeros((2, len(lists), count))
        for row, (_, at) in enumerate(lists):
            self._rated[row, self.of[item[at]]] = 1
            self._d[row, self.of[item[at]]] = d[at]
        self._sizes = np.bincount(self.of, minlength=count)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._members = np.argsort(self.of, kind="stable")
        self._taken = np.zeros(n_items, bool)

    def sums(self, item: int) -> np.ndarray:
        """:data:`SUMS` of ``item`` with the items of each group, over ``users``."""
        sums = np.zeros((len(SUMS), len(self._sizes)))
        for row in np.flatnonzero(self._rated[:, self.of[item]]):
            own, rated, other = self._d[row, self.of[item]], self._rated[row], self._d[row]
            sums += np.stack([rated, own * other, own * own * rated, other * other])
        return sums

    def _first(self, groups: np.ndarray, taken: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The first ``k`` items of each group that are not taken, and their groups."""
        lengths = np.minimum(self._sizes[groups], taken[groups] + k)
        members, group = self._members[_ranges(self._starts[groups], lengths)], np.repeat(groups, lengths)
        free = ~self._taken[members]
        members, group = members[free], group[free]
        early = np.ones(len(group), bool)
        early[k:] = group[k:] != group[:-k]
        return members[early], group[early]

    def best(self, sums: np.ndarray, others: np.ndarray, keep: Callable[[np.ndarray], np.ndarray],
             k: int) -> tuple[np.ndarray, np.ndarray]:
        """The items to ``keep``, ``k`` at most, without ``others``, and their groups.

        A group's first item comes before its others, so only the groups of the
        ``k`` best first items matter.
        """
        self._taken[others] = True
        taken = np.bincount(self.of[others], minlength=len(self._sizes))
        first, groups = self._first(np.flatnonzero((sums[0] > 0) & (self._sizes > taken)), taken, 1)
        groups = groups[np.argsort(first)]
        found = self._first(groups[keep(sums[:, groups])], taken, k)
        self._taken[others] = False
        return found


class _Block:
    """The ratings of the users of one block, and the sums over common users for its items."""

    def __init__(self, table: pa.Table, n_items: int):
        self.item, self.lengths = _flat(table.column("item"))
        self.d = _flat(table.column("d"))[0]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self._slot = np.zeros(n_items, np.int64)
        self._sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def entries(self, users: np.ndarray) -> np.ndarray:
        """Places of all ratings of some users, user after user."""
        return _ranges(self.starts[users], self.lengths[users])

    def groups(self) -> _Groups:
        return _Groups(self.item, self.d, self.starts, self.lengths, len(self._slot))

    def _shared(self, user: int, items: np.ndarray) -> np.ndarray:
        """Places of a user's ratings of some items."""
        start = self.starts[user]
        if user not in self._sorted:
            rated = self.item[start:start + self.lengths[user]]
            order = np.argsort(rated)
            self._sorted[user] = rated[order], order
        rated, order = self._sorted[user]
        at = np.minimum(np.searchsorted(rated, items), len(rated) - 1)
        return start + order[at[rated[at] == items]]

    def _pieces(self, users: np.ndarray, own: np.ndarray,
                among: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of the users' ratings, and for each what its user has in ``own``."""
        if among is not None:
            long = self.lengths[users] > LONG_ROW + LOOKUP * len(among)
            if long.any():
                items = np.unique(among)
                at = [self._shared(user, items) for user in users[long]]
                yield np.concatenate(at), np.repeat(own[long], [len(places) for places in at])
                users, own = users[~long], own[~long]
        cuts = np.flatnonzero(np.diff(np.cumsum(self.lengths[users]) // STEP_PAIRS)) + 1
        for some, values in zip(np.split(users, cuts), np.split(own, cuts)):
            yield self.entries(some), np.repeat(values, self.lengths[some])

    def _added(self, at: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        item, other, order = self.item[at], self.d[at], np.arange(len(at))
        self._slot[item] = order
        found = np.sort(item[self._slot[item] == order])
        self._slot[found] = np.arange(len(found))
        slot = self._slot[item]
        return found, np.stack([np.bincount(slot, weights, len(found))
                                for weights in (None, own * other, own * own, other * other)])

    def sums(self, item: int, places: np.ndarray, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The other items rated by the users who have ``item`` at ``places``, and :data:`SUMS` for each.

        Where only items ``among`` some matter, the sums of others may be incomplete.
        """
        users = np.searchsorted(self.starts, places, "right") - 1
        pieces = self._pieces(users, self.d[places], among)
        found, sums = self._added(*next(pieces))
        for piece in pieces:
            more, added = self._added(*piece)
            every = np.union1d(found, more)
            total = np.zeros((len(SUMS), len(every)))
            total[:, np.searchsorted(every, found)] = sums
            total[:, np.searchsorted(every, more)] += added
            found, sums = every, total
        others = found != item
        return found[others], sums[:, others]

    def best(self, item: int, places: np.ndarray, groups: _Groups, keep: Callable[[np.ndarray], np.ndarray],
             k: int) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`sums`, for the other items to ``keep`` alone, which are ``k`` at most."""
        grouped = np.isin(np.searchsorted(self.starts, places, "right") - 1, groups.users)
        found, sums = self.sums(item, places[~grouped])
        if grouped.any():
            shared = groups.sums(item)
            sums = sums + shared[:, groups.of[found]]
            more, group = groups.best(shared, np.append(found, item), keep, k)
            kept = keep(sums)
            found, sums = np.append(found[kept], more), np.hstack([sums[:, kept], shared[:, group]])
            order = np.argsort(found)
            found, sums = found[order], sums[:, order]
        kept = keep(sums)
        return found[kept], sums[:, kept]


def _by_item(item: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each item at ``places`` with its places."""
    places = places[np.argsort(item[places], kind="stable")]
    for group in np.split(places, np.flatnonzero(np.diff(item[places])) + 1):
        if len(group):
            yield int(item[group[0]]), group


def _likeness(sums: np.ndarray, lam: float) -> np.ndarray:
    similarity = sums[1] / (np.sqrt(sums[2] * sums[3]) + lam)
    return np.where(np.abs(similarity) < 1e-9, 0.0, similarity)


def _similarity(lam: float) -> Column:
    similarity = F.col("s") / (F.sqrt(F.col("aa") * F.col("bb")) + F.lit(lam))
    return F.when(F.abs(similarity) < 1e-9, 0.0).otherwise(similarity)


def _best(similarity: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest similarities at nine decimals, the first places among equal ones."""
    if len(similarity) <= k:
        return np.arange(len(similarity))
    value = np.round(similarity, 9)
    least = np.partition(value, len(value) - k)[len(value) - k]
    above = np.flatnonzero(value > least)
    return np.concatenate([above, np.flatnonzero(value == least)[:k - len(above)]])


def _pair_sums(dealt: _Dealt, keep: Callable[[np.ndarray], np.ndarray], only_split: bool = False,
               k: int | None = None) -> DataFrame:
    """``(movieId, neighbourId, n, s, aa, bb)``: of whole items the neighbours to ``keep``, of split ones all.

    Give ``k`` where ``keep`` takes the ``k`` best at most, and the first of equal ones.
    """
    first, parts, whole = dealt.first, dealt.parts, dealt.whole

    def summed(table: pa.Table) -> pa.Table:
        number = table.column("block")[0].as_py()
        block = _Block(table, len(first))
        start = first[block.item]
        places = np.flatnonzero((start <= number) & (number < start + parts[block.item]))
        groups = block.groups() if k and number < whole else None
        out = []
        for item, at in _by_item(block.item, places):
            if groups:
                found, sums = block.best(item, at, groups, keep, k)
            else:
                found, sums = block.sums(item, at)
                kept = keep(sums) if number < whole else slice(None)
                found, sums = found[kept], sums[:, kept]
            out.append((np.full(len(found), item), found, *sums))
        columns = [np.concatenate(column) for column in zip(*out)]
        return pa.table([pa.array(column, kind) for column, kind in zip(
            columns, [pa.int32()] * 2 + [pa.float64()] * 4)], names=["a", "b", *SUMS])

    rows = dealt.users.select("item", "d", F.explode("blocks").alias("block"))
    rows = rows.filter(F.col("block") >= whole) if only_split else rows
    sums = rows.groupBy("block").applyInArrow(summed, SUMS_SCHEMA).groupBy("a", "b").agg(
        *[F.sum(name).alias(name) for name in SUMS])
    named = [dealt.items.select(F.col("item").alias(at), F.col("movieId").alias(name))
             for at, name in (("a", "movieId"), ("b", "neighbourId"))]
    return sums.join(named[0], "a").join(named[1], "b").select(
        "movieId", "neighbourId", F.col("n").cast("bigint").alias("n"), *SUMS[1:])


def nearest_items(centred: DataFrame, k: int = 10, lam: float = 5.0, block_ratings: int = BLOCK_RATINGS) -> DataFrame:
    """``(movieId, rank, neighbourId, n, similarity)``: the ``k`` most similar items of each item.

    Similarities are compared at nine decimals; the smaller id wins a tie.
    """
    ship_library(centred.sparkSession)
    sums = _pair_sums(_deal(centred, block_ratings=block_ratings), lambda sums: _best(_likeness(sums, lam), k), k=k)
    order = Window.partitionBy("movieId").orderBy(F.round("similarity", 9).desc(), "neighbourId")
    return sums.withColumn("similarity", _similarity(lam)).withColumn("rank", F.row_number().over(order)).filter(
        F.col("rank") <= k).select("movieId", "rank", "neighbourId", "n", "similarity")


def neighbour_residuals(wanted: DataFrame, left: DataFrame, lam: float = 5.0,
                        block_ratings: int = BLOCK_RATINGS) -> DataFrame:
    """``(userId, movieId, near)``: what a user's residuals for similar items say about each wanted pair.

    ``left`` has one residual ``d`` per user and item, with the user's ``n_items``.
    ``near`` is the mean residual over the user's items of positive similarity,
    weighted by similarity and shrunk by ``lam``; pairs without such an item are
    left out.  The wanted pair itself never counts.
    """
    ship_library(left.sparkSession)
    wanted = wanted.select("userId", "movieId").distinct()
    dealt = _deal(left, wanted, block_ratings)
    first, whole = dealt.first, dealt.whole

    def told(table: pa.Table) -> pa.Table:
        number = table.column("block")[0].as_py()
        block, likeness = _Block(table, len(first)), np.zeros(len(first))
        asked, lengths = _flat(table.column("asked"))
        asking = np.repeat(np.arange(len(lengths)), lengths)
        places = dict(_by_item(block.item, np.flatnonzero(first[block.item] == number)))
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for item, at in _by_item(asked, np.flatnonzero(first[asked] == number)):
            users = asking[at]
            entries, lengths = block.entries(users), block.lengths[users]
            rated = block.item[entries]
            found, sums = block.sums(item, places[item], rated)
            likeness[found] = np.maximum(_likeness(sums, lam), 0.0)
            weights, starts = likeness[rated], np.cumsum(lengths) - lengths
            total = np.add.reduceat(weights, starts)
            near = np.add.reduceat(weights * block.d[entries], starts) / (total + lam)
            likeness[found] = 0.0
            out.append((users[total > 0], np.full(np.count_nonzero(total > 0), item), near[total > 0]))
        users, items, near = (np.concatenate(column) for column in zip(*out))
        return pa.table({"userId": table.column("userId").take(pa.array(users)),
                         "item": pa.array(items, pa.int32()), "near": near})

    rows = dealt.users.select("userId", "item", "d", "asked", F.explode("blocks").alias("block"))
    near = rows.filter(F.col("block") < whole).groupBy("block").applyInArrow(
        told, "userId long, item int, near double").join(dealt.items, "item").select("userId", "movieId", "near")
    if not (dealt.parts > 1).any():
        return near
    similar = _pair_sums(dealt, lambda sums: slice(None), only_split=True).select(
        "movieId", "neighbourId", _similarity(lam).alias("similarity")).filter("similarity > 0")
    rated = left.select("userId", F.col("movieId").alias("neighbourId"), "d")
    return near.unionByName(
        wanted.join(dealt.items.filter("parts > 1").select("movieId"), "movieId").join(rated, "userId")
        .join(similar, ["movieId", "neighbourId"]).groupBy("userId", "movieId")
        .agg((F.sum(F.col("similarity") * F.col("d")) / (F.sum("similarity") + lam)).alias("near")))
