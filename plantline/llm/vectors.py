"""Near-duplicate embeddings by quantised tile products.

Unit vectors are rounded to 8-bit steps. A product of two rounded vectors is off
from the cosine by at most |e_a| + |e_b| + |e_a||e_b|, where |e| is the length of
each vector's own rounding error. Pairs further than that below the threshold are no
links, pairs further above it are; the others are computed again in double
precision, so no link is lost or made up by rounding.

Vectors of one label are dealt to tiles, and a task compares two tiles. Every tile meets
every other of its label, so only the 8-bit values travel to all these tasks. Vectors in
doubtful pairs are then fetched in full. Equal vectors of a label are one row with a
count. A task returns, for each vector, its number of links and the joins between
separate parts, never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.components import connected_components
from plantline.llm.staging import stored
from plantline.session import checkpoint_root

#: Vectors in a tile. Two tiles of 1,024 dimensions take about 60 MB while compared, and 200 MB if all are in doubt.
TILE = 4096
STEPS = 127

#: 8-bit values, and scale and rounding error of each row.
Rounded = tuple[np.ndarray, np.ndarray, np.ndarray]
LINKS = "rep bigint, n bigint, `to` bigint"


def unit_length(vectors: np.ndarray) -> np.ndarray:
    """Rows of doubles scaled to length 1."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return unit / np.sqrt(np.einsum("ij,ij->i", unit, unit))[:, None]


def quantise(unit: np.ndarray) -> Rounded:
    """Unit vectors rounded to 8-bit steps."""
    scale = np.abs(unit).max(axis=1) / STEPS
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def possible_links(a: Rounded, b: Rounded | None, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs that may have a cosine >= ``threshold``, in blocks: positions in ``a``, in ``b``, and whether they surely do.

    Without ``b``, pairs inside ``a``, each once. The answer for a pair does not depend on what else is compared.
    """
    small_a, scale_a, error_a = a
    small_b, scale_b, error_b = a if b is None else b
    # Products of 8-bit values are whole numbers that single precision holds up to 1,040 dimensions.
    exact = np.float32 if small_a.shape[1] * STEPS**2 < 1 << 24 else np.float64
    right = small_b.astype(exact).T
    for at in range(0, len(small_a), 256):
        part = slice(at, at + 256)
        product = (small_a[part].astype(exact) @ right) * (scale_a[part, None] * scale_b)
        slack = error_a[part, None] + error_b + error_a[part, None] * error_b + 1e-5
        i, j = np.nonzero(product + slack >= threshold)
        sure = (product[i, j] - slack[i, j]) >= threshold
        i += at
        if b is None:
            once = i < j
            i, j, sure = i[once], j[once], sure[once]
        yield i, j, sure


def at_least(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, threshold: float) -> np.ndarray:
    """Whether rows ``i`` of ``a`` and ``j`` of ``b``, unit vectors, have a cosine >= ``threshold`` in double precision."""
    steps = range(0, len(i), 1 << 16)
    parts = [np.einsum("ij,ij->i", a[i[k : k + (1 << 16)]], b[j[k : k + (1 << 16)]]) >= threshold for k in steps]
    return np.concatenate([np.empty(0, bool), *parts])


def joining_links(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that links (i, j) lead to, itself included."""
    label = np.arange(n)
    while True:
        new = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _summed(ids: np.ndarray, copies: np.ndarray, blocks: Iterable[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Links of each vector, and the first vector it is joined to, from blocks of linked positions."""
    links, to = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for i, j in blocks:
        if len(i):
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            to = joining_links(len(ids), np.concatenate([i, np.arange(len(ids))]), np.concatenate([j, to]))
    out = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(ids[out]), pa.array(links[out]), pa.array(ids[to[out]])], ["rep", "n", "to"])


def _doubles(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks]).reshape(len(column), -1)


def _tile(rows: pa.Table) -> pa.Table:
    """One row for all vectors of a tile."""
    small, scale, error = quantise(unit_length(_doubles(rows["v"])))
    packed = {"ids": rows["rep"].to_numpy(), "copies": rows["copies"].to_numpy(), "small": small, "scale": scale, "error": error}
    keys = {c: rows[c].slice(0, 1) for c in ("label", "dims", "tile", "tiles")}
    return pa.table(keys | {c: pa.array([v.tobytes()], pa.binary()) for c, v in packed.items()})


DOUBTFUL = pa.schema(
    [("rep", pa.int64()), ("n", pa.int64()), ("to", pa.int64()), ("pair", pa.string()), ("right", pa.bool_())]
    + [("copies", pa.int64()), ("small", pa.binary()), ("scale", pa.float64()), ("error", pa.float64())]
)


def _compare(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of the sure links of each pair of tiles; and, with ``pair`` set, the vectors in doubtful pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            sides = [row["left"], row["right"]] if row["right"] else [row["left"]]
            column = lambda name, kind: [np.frombuffer(s[name], kind) for s in sides]
            ids, copies = (np.concatenate(column(c, np.int64)) for c in ("ids", "copies"))
            scales, errors = column("scale", np.float64), column("error", np.float64)
            smalls = [v.reshape(len(scale), -1) for v, scale in zip(column("small", np.int8), scales)]
            a, b = [*zip(smalls, scales, errors), None][:2]
            split = len(scales[0]) if b else 0
            doubtful = np.zeros(len(ids), bool)

            def sure_links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for i, j, sure in possible_links(a, b, threshold):
                    doubtful[i[~sure]] = doubtful[j[~sure] + split] = True
                    yield i[sure], j[sure] + split

            links = _summed(ids, copies, sure_links())
            yield pa.RecordBatch.from_arrays(
                [links[f.name] if f.name in links.schema.names else pa.nulls(len(links), f.type) for f in DOUBTFUL], schema=DOUBTFUL
            )
            open_ = np.flatnonzero(doubtful)
            small, scale, error = (np.concatenate(v)[open_] for v in (smalls, scales, errors))
            values = {"rep": ids[open_], "copies": copies[open_], "scale": scale, "error": error}
            values |= {"pair": [row["pair"]] * len(open_), "right": (open_ >= split) & bool(b), "small": [v.tobytes() for v in small]}
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[f.name], f.type) if f.name in values else pa.nulls(len(open_), f.type) for f in DOUBTFUL], schema=DOUBTFUL
            )

    return run


def _recompute(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Sums of the links among the doubtful pairs of two tiles, from the full vectors."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("right")
        unit = unit_length(_doubles(rows["v"]))
        small = np.frombuffer(b"".join(rows["small"].to_pylist()), np.int8).reshape(len(unit), -1)
        rounded = small, rows["scale"].to_numpy(), rows["error"].to_numpy()
        split = int(np.count_nonzero(~rows["right"].to_numpy()))
        two = split < len(unit)
        a, b = (tuple(v[:split] for v in rounded), tuple(v[split:] for v in rounded)) if two else (rounded, None)

        def links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for i, j, sure in possible_links(a, b, threshold):
                i, j = i[~sure], j[~sure] + (split if two else 0)
                linked = at_least(unit, unit, i, j, threshold)
                yield i[linked], j[linked]

        return pa.Table.from_batches([_summed(rows["rep"].to_numpy(), rows["copies"].to_numpy(), links())])

    return run


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.93,
    tile: int = TILE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Vectors of the same label linked by a cosine of ``threshold`` or more.

    One row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (it is that one). A row links with nothing if its label or vector is
    null, or its vector is empty, zero, or holds a null or non-finite number;
    vectors of different lengths do not link either. Repeated rows are rows of
    their own and link with each other. Rows with a null id keep it: their links
    count, their ``component_id`` is null only where no id is reachable.
    """
    checkpoint_root(vectors.sparkSession)
    v = F.col(vector_col).cast("array<double>")
    fit = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    fit = F.coalesce(fit & F.col(label_col).isNotNull(), F.lit(False))
    rows = vectors.select(
        F.col(id_col).alias("vec_id"),
        F.when(fit, F.col(label_col).cast("string")).alias("label"),
        F.when(fit, v).alias("v"),
        # Rows that link with nothing have no key.
        F.when(fit, F.sha2(F.to_json(F.struct(F.col(label_col), v)), 256)).alias("same"),
    ).checkpoint()
    reps = (
        rows.where("same IS NOT NULL")
        .groupBy("same")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"), F.first("label").alias("label"), F.first("v").alias("v"))
        .select("*", F.monotonically_increasing_id().alias("rep"), F.size("v").alias("dims"))
        .checkpoint()
    )
    tiles = reps.groupBy("label", "dims").agg(F.ceil(F.count(F.lit(1)) / F.lit(tile)).cast("int").alias("tiles"))
    dealt = reps.join(tiles, ["label", "dims"]).withColumn("tile", F.pmod(F.xxhash64("rep"), "tiles").cast("int"))
    packed = (
        dealt.select("label", "dims", "tile", "tiles", "rep", "copies", "v")
        .groupBy("label", "dims", "tile")
        .applyInArrow(_tile, "label string, dims int, tile int, tiles int, ids binary, copies binary, small binary, scale binary, error binary")
        .checkpoint()
    )
    side = F.struct("ids", "copies", "small", "scale", "error")
    # Every tile goes once to each pair it is part of; both halves of a pair meet in one group.
    pairs = (
        packed.select("*", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .groupBy("label", "dims", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
        .agg(
            F.max(F.when(F.col("tile") == F.least("tile", "other"), side)).alias("left"),
            F.max(F.when(F.col("tile") > F.col("other"), side)).alias("right"),
        )
        .where("low = high OR left IS NOT NULL AND right IS NOT NULL")  # a tile may have got no vectors
        .select("left", "right", F.to_json(F.struct("label", "dims", "low", "high")).alias("pair"))
    )
    compared = pairs.mapInArrow(
        _compare(threshold), LINKS + ", pair string, `right` boolean, copies bigint, small binary, scale double, error double"
    ).checkpoint()
    doubtful = compared.where("pair IS NOT NULL").drop("n", "to").join(reps.select("rep", "v"), "rep")
    again = doubtful.groupBy("pair").applyInArrow(_recompute(threshold), LINKS).checkpoint()
    found = compared.where("pair IS NULL").select("rep", "n", "to").union(again)
    counts = found.groupBy("rep").agg(F.sum("n").alias("n"))
    parts = connected_components(found.select(F.col("rep").alias("a"), F.col("to").alias("b")))
    named = (
        reps.select("same", "rep", "copies", "first_id")
        .join(counts, "rep", "left")
        .join(parts.withColumnRenamed("node", "rep"), "rep", "left")
        .withColumn("part", F.coalesce("component", "rep"))
    )
    # Stored sides let the joins split a group that very many vectors are in.
    named = stored(named, "named-vectors")
    smallest = stored(named.groupBy("part").agg(F.min("first_id").alias("component_id")), "vector-groups")
    by_vector = named.join(smallest, "part").select(
        "same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    by_vector = stored(by_vector, "grouped-vectors")
    component = F.when(F.col("same").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (
        rows.select("vec_id", "same")
        .join(by_vector, "same", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )
