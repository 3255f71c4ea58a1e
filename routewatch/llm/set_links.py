"""Links between texts whose shingle sets are similar, given where the texts may meet.

Texts link when their sets share at least four fifths of their union. What brings two texts
together (a common shingle, an equal part of a signature) is a meeting point. A popular one
can hold any number of texts, so not all of its pairs are compared:

1. Each text is compared with one leader of the point, and what links becomes one component.
   Around an original, this joins most of its edited copies with one comparison each.
2. Where few texts meet that are still in different components, they are compared with
   each other, unless their places there show that they cannot link.
3. Where many do, each is reduced to its differences from the leader. Two sets that link,
   but not both with the leader, share many of these differences, so they must share one of
   the first few. Only such pairs are compared, not all pairs of the crowd.

Comparisons go through a prefix tree of the ordered sets. Neighbours in it share the
overlap of their common beginning, and a branch is left as soon as what remains cannot
reach the threshold. No link between texts that meet is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewatch.llm import bit_filter, tables
from routewatch.llm.components import components
from routewatch.llm.shingles import chunks, mix, shingle_sets

#: Widespread shingles that are put last; which ones changes the cost, never the result.
MAX_WIDESPREAD = 100_000
#: Up to so many classes at a point are compared directly, more by their differences from the leader.
FEW = 100
#: Sets compared with one leader in one task.
BRANCH = 200
#: Large crowds are reduced in so many passes, since each set is moved to every leader it has.
PASSES, LEAST_IN_PASS = 4, 5_000
NONE = np.zeros(0, np.uint64)


def needed(n: np.ndarray | int, m: np.ndarray | int) -> np.ndarray | int:
    """Smallest overlap with which sets of n and m shingles link (100 * both >= 80 * either)."""
    return -(-4 * (n + m) // 9)


class GlobalOrder:
    """Puts shingles in the order all sets share: by hash, the widespread ones last.

    Widespread shingles get the highest numbers, so that sorted sets are in this order.
    """

    def __init__(self, widespread: np.ndarray):
        self.sorted = np.sort(widespread)
        self.place = np.argsort(widespread, kind="stable")

    def arrange(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.sorted):
            return shingles
        at = np.minimum(np.searchsorted(self.sorted, shingles), len(self.sorted) - 1)
        late = self.sorted[at] == shingles
        last = np.uint64(2 ** 64 - MAX_WIDESPREAD) + self.place[at[late]].astype(np.uint64)
        return np.concatenate([shingles[~late], np.sort(last)])


def pack(shingles: np.ndarray) -> bytes:
    """A sorted set as its compressed steps, highest bytes first: widespread shingles take few bytes."""
    steps = np.diff(shingles, prepend=np.uint64(0)).astype(">u8")
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy()
    return np.cumsum(steps.view(">u8").ravel().astype(np.uint64), dtype=np.uint64)


def overlaps(probe: np.ndarray, ranked: list[np.ndarray]) -> list[bool]:
    """Which of the sets link with ``probe``: a walk through the prefix tree of the ordered sets.

    Taken in lexical order, each set continues from the beginning it shares with the one
    before, whose overlap so far is kept.
    """
    walk = sorted(range(len(ranked)), key=lambda i: ranked[i][:64].tolist())
    linked = [False] * len(ranked)
    before, so_far = np.zeros(0, np.uint64), np.zeros(1, np.int64)
    for i in walk:
        own, least = ranked[i], needed(len(ranked[i]), len(probe))
        if least > min(len(own), len(probe)):
            continue
        most = min(len(own), len(before))
        differs = np.flatnonzero(own[:most] != before[:most])
        depth = int(differs[0]) if len(differs) else most
        path = so_far[:depth + 1]
        while True:
            if path[-1] + len(own) - depth < least or depth == len(own):
                break
            part = own[depth:depth + 128]
            at = np.minimum(np.searchsorted(probe, part), len(probe) - 1)
            path = np.concatenate([path, path[-1] + np.cumsum(probe[at] == part)])
            depth += len(part)
        linked[i] = depth == len(own) and path[-1] >= least
        before, so_far = own[:depth], path
    return linked


def profile(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of 256 equal ranges of hashes."""
    return np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=256).astype(np.uint32).tobytes()


def _can_link(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose profiles allow a link: no range can add more than its smaller count.

    Profiles are small, so most pairs are settled before any whole set is moved.
    """
    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("profile").alias(f"profile_{name}"))

    def allowed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = lambda column: np.frombuffer(b"".join(column), np.uint32).reshape(-1, 256)
        for batch in batches:
            most = np.minimum(read(batch["profile_a"]), read(batch["profile_b"])).sum(1, dtype=np.int64)
            yield batch.loc[9 * most >= 4 * (batch["n_a"] + batch["n_b"]).to_numpy(), ["a", "b"]]

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(allowed, "a long, b long")


def _beside_leader(pairs: DataFrame, sets: DataFrame, work: Callable[[np.ndarray, np.ndarray, pd.DataFrame], pd.DataFrame],
                   schema: str, late: DataFrame | None = None) -> DataFrame:
    """Calls ``work`` with the shingles of a leader ``b`` and the rows of up to some BRANCH of its members ``a``.

    In between stands what ``late`` (b, late) has for the leader, nothing by default.
    """
    sets = sets.select("doc_id", "shingles")
    many = pairs.groupBy("b").agg(F.ceil(F.count("*") / BRANCH).cast("int").alias("parts"))
    members = (pairs.join(many, "b").withColumn("part", F.pmod(F.xxhash64("a"), "parts").cast("int"))
               .join(sets, pairs["a"] == sets["doc_id"]).select(*pairs.columns, "part", "parts", "shingles"))
    leaders = many.select("b", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).join(
        sets, F.col("b") == sets["doc_id"]).select("b", "part", "shingles")
    leaders = leaders.join(late, "b", "left") if late is not None else leaders.withColumn("late", F.lit(None).cast("array<long>"))

    def by_part(group: pd.DataFrame) -> pd.DataFrame:
        leads = group["a"].isna()
        if not leads.any() or leads.all():
            return work(NONE, NONE, group[:0])
        lead = group[leads].iloc[0]
        return work(unpack(lead["shingles"]), NONE if lead["late"] is None else np.array(lead["late"], np.int64).view(np.uint64), group[~leads])

    return members.unionByName(leaders, allowMissingColumns=True).groupBy("b", "part").applyInPandas(by_part, schema)


#: Two sets that first meet at this point can still link: enough shingles remain in both.
REACH = "9 * least(n - place, other_n - other_place) >= 4 * (n + other_n)"


def beside(meetings: DataFrame, *keys: str) -> DataFrame:
    return meetings.select(*keys, *[F.col(c).alias(f"other_{c}") for c in meetings.columns if c not in keys])


def _led_pairs(meetings: DataFrame, leaders: DataFrame) -> DataFrame:
    """Every class with the leader of each of its points."""
    pairs = meetings.join(leaders, "point").where("first_id <> other_first_id").where(REACH)
    return pairs.select(F.col("first_id").alias("a"), F.col("other_first_id").alias("b")).distinct()


def _still_apart(meetings: DataFrame, found: DataFrame, scratch: tables.Scratch) -> DataFrame:
    """The meetings at points that hold several components, with the number ``k`` of classes there."""
    placed = meetings.join(found, meetings["first_id"] == found["doc_id"], "left").select(
        *meetings.columns, F.coalesce("component", "first_id").alias("component"))
    placed = scratch.stored(placed, "placed")
    apart = placed.groupBy("point").agg(F.count("*").alias("k"), F.min("component").alias("low"),
                                          F.max("component").alias("high")).where("low <> high")
    return scratch.stored(placed.join(apart.select("point", "k"), "point"), "apart")


def _few_pairs(apart: DataFrame, few: int) -> DataFrame:
    """Where few classes meet: all pairs in different components that can still link."""
    rows = apart.where(F.col("k") <= few).drop("k")
    pairs = rows.join(beside(rows, "point"), "point").where(
        "first_id < other_first_id and component <> other_component").where(REACH)
    return pairs.select(F.col("first_id").alias("a"), F.col("other_first_id").alias("b"))


def differences(leader: np.ndarray, own: np.ndarray) -> np.ndarray:
    """What only one of the two sets has."""
    return np.concatenate([np.setdiff1d(own, leader, assume_unique=True), np.setdiff1d(leader, own, assume_unique=True)])


def first_differences(leader: np.ndarray, late: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, int]:
    """The first differences of a set from its leader, and the number of all.

    The order is the same for all sets of a leader: what many of them differ in (``late``)
    comes last, in the order given. Sets x and y with p and q differences, c of them in
    common, link when 9 * (p + q - 2 * c) is at most the sum of their sizes. If y links with
    the leader and x does not, c is thus over 4 * q / 9, and at least p less a quarter of the
    size of x. One of so many common differences is among those returned for both.
    """
    found = differences(leader, own)
    if len(late):
        by_value = np.argsort(late)
        at = np.minimum(np.searchsorted(late, found, sorter=by_value), len(late) - 1)
        found = found[np.argsort(np.where(late[by_value[at]] == found, by_value[at], -1), kind="stable")]
    p, n = len(found), len(own)
    common = 4 * p // 9 + 1 if 9 * p <= n + len(leader) else max(1, p - n // 4)
    return found[:p - common + 1], p


#: Two sets that first share a difference at this one can still link: enough differences remain in both.
CLOSE = "18 * least(p - at, other_p - other_at) >= 9 * (p + other_p) - n - other_n"


class SetLinks:
    """Finds the links between the texts of ``docs`` (doc_id, text), as sets of ``size`` words in a row.

    ``widespread`` shingles are put last in all sets. ``likely`` may drop pairs (a, b) that
    a cheaper test rules out. More than ``few`` texts at a point are a crowd.
    """

    def __init__(self, docs: DataFrame, scratch: tables.Scratch, size: int = 5, widespread: np.ndarray = NONE,
                 likely: Callable[[DataFrame], DataFrame] = lambda pairs: pairs, few: int | None = None):
        self.few = FEW if few is None else few
        self.docs, self.scratch, self.size, self.likely = docs.select("doc_id", "text"), scratch, size, likely
        self.order = docs.sparkSession.sparkContext.broadcast(GlobalOrder(widespread))

    def _sets(self, pairs: DataFrame, profiles: bool) -> DataFrame:
        """Size, profile (if asked for) and shingles of every document in the pairs (a, b)."""
        shared, size = self.order, self.size

        def arranged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                texts = batch["text"].tolist()
                for a, b in chunks(texts):
                    sets = list(shingle_sets(texts[a:b], size))
                    yield pd.DataFrame({"doc_id": batch["doc_id"][a:b].to_numpy(), "n": [len(s) for s in sets],
                                        "profile": [profile(s) if profiles else None for s in sets],
                                        "shingles": [pack(shared.value.arrange(s)) for s in sets]})

        ids = self.scratch.stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared_ids")
        return self.scratch.stored(bit_filter.only(self.docs, "doc_id", ids).mapInPandas(
            arranged, "doc_id long, n int, profile binary, shingles binary"), "compared_sets")

    def links(self, pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) of doc_ids that link; ``b`` leads."""
        def compared(leader: np.ndarray, _: np.ndarray, rows: pd.DataFrame) -> pd.DataFrame:
            found = overlaps(leader, [unpack(s) for s in rows["shingles"]])
            return rows.loc[np.array(found, bool), ["a", "b"]].astype("int64")

        pairs = self.scratch.stored(self.likely(pairs), "pairs")
        sets = self._sets(pairs, profiles=True)
        close = self.scratch.stored(_can_link(pairs, sets), "close_pairs")
        found = self.scratch.stored(_beside_leader(close, sets, compared, "a long, b long"), "links")
        self.scratch.discard(pairs, sets, close)
        return found

    def _shared_differences(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Per leader ``b`` the differences that about a fiftieth of its members have or more, the rarest first.

        Each task returns only what is frequent among its own members. Counts are therefore
        a little low, which changes the order of the differences, but not what is found.
        """
        def counted(leader: np.ndarray, _: np.ndarray, rows: pd.DataFrame) -> pd.DataFrame:
            found, hits = np.unique(np.concatenate([NONE, *[differences(leader, unpack(s)) for s in rows["shingles"]]]), return_counts=True)
            often = (hits > 1) & (100 * hits >= len(rows))
            return pd.DataFrame({"b": rows["b"].iloc[0] if len(rows) else 0, "difference": found[often].view(np.int64), "hits": hits[often]})

        hits = _beside_leader(members, sets, counted, "b long, difference long, hits long").groupBy("b", "difference").agg(
            F.sum("hits").alias("hits"))
        often = hits.join(members.groupBy("b").agg(F.count("*").alias("of")), "b").where("hits > 1 and 50 * hits >= of")
        often = often.groupBy("b").agg(F.array_sort(F.collect_list(F.struct("hits", "difference"))).alias("late"))
        return self.scratch.stored(often.select("b", F.transform("late", lambda d: d["difference"]).alias("late")), "shared_differences")

    def _crowded_pairs(self, apart: DataFrame, leaders: DataFrame) -> DataFrame:
        """Where many classes meet: pairs in different components that share an early difference from the leader."""
        members = apart.where(F.col("k") > self.few).join(leaders, "point").where("first_id <> other_first_id").select(
            F.col("first_id").alias("a"), F.col("other_first_id").alias("b"), "component").distinct()
        members = self.scratch.stored(members, "crowds")

        def reduced(leader: np.ndarray, late: np.ndarray, rows: pd.DataFrame) -> pd.DataFrame:
            whole = (rows["parts"] == 1).all()  # then a difference that only one member has can be left out here
            own = [unpack(s) for s in rows["shingles"]]
            found = [first_differences(leader, late, s) for s in own]
            counts = [len(d) for d, _ in found]
            of_leader = mix(rows["b"].to_numpy(np.int64)[:1].view(np.uint64))  # the same difference from another leader is another point
            rows = pd.DataFrame({
                "a": np.repeat(rows["a"].to_numpy(np.int64), counts),
                "component": np.repeat(rows["component"].to_numpy(np.int64), counts),
                "point": mix(np.concatenate([d for d, _ in found]) + of_leader).view(np.int64) if found else np.zeros(0, np.int64),
                "n": np.repeat(np.array([len(s) for s in own], np.int32), counts),
                "p": np.repeat(np.array([p for _, p in found], np.int32), counts),
                "at": np.concatenate([np.arange(c, dtype=np.int32) for c in counts] or [np.zeros(0, np.int32)])})
            return rows[rows["point"].duplicated(keep=False)] if whole else rows

        sets = self._sets(members, profiles=False)
        passes = max(1, min(PASSES, members.count() // LEAST_IN_PASS))
        parts = []
        for i in range(passes):
            led = members.where(F.pmod(F.xxhash64("b"), F.lit(passes)) == i)
            parts.append(self.scratch.stored(_beside_leader(
                led, sets, reduced, "a long, component long, point long, n int, p int, at int",
                self._shared_differences(led, sets)), "differences"))
        self.scratch.discard(sets)
        rows = reduce(DataFrame.unionByName, parts)
        # most differences are found in one component only, and need not be moved for the join
        shared = rows.groupBy("point").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        shared = self.scratch.stored(shared.select("point"), "met_differences")
        met = self.scratch.stored(bit_filter.only(rows, "point", shared), "shared_rows")
        self.scratch.discard(*parts, shared)
        pairs = met.join(beside(met, "point"), "point").where("a < other_a and component <> other_component").where(CLOSE)
        return pairs.select("a", F.col("other_a").alias("b"))

    def components(self, meetings: DataFrame, leaders: DataFrame) -> DataFrame:
        """For every linked text (doc_id) ``component``, the smallest doc_id that its links reach.

        ``meetings``: per point and text (first_id) the size ``n`` of its set, and the least
        ``place`` that its shingles shared there can have. ``leaders``: one of them per point,
        its columns prefixed with other_.
        """
        led = self.links(_led_pairs(meetings, leaders))
        found = components(led)
        apart = _still_apart(meetings, found, self.scratch)
        others = self.links(_few_pairs(apart, self.few).unionByName(self._crowded_pairs(apart, leaders)).distinct())
        return components(led.unionByName(others))


def of_documents(members: DataFrame, classes: DataFrame, found: DataFrame) -> DataFrame:
    """Per document (doc_id, n, key, key2) its n_shingles and component_id, from those of the classes of equal sets."""
    by_class = classes.join(found, classes["first_id"] == found["doc_id"], "left").select(
        "key", "key2", F.coalesce("component", "first_id").alias("component_id"))
    by_class = tables.stored(by_class, "class_components")
    return members.join(by_class, ["key", "key2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
