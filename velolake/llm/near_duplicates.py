"""Finding documents that share most of their runs of five words.

Documents with equal sets of runs are one class of copies. For the others, the
join follows chosen paths: a set stands in by the smallest hashes under many
hash functions, its tokens. Each run of the join splits the sets on the tokens
of one or two functions picked at random, splits large buckets again, and
compares all sets in a small one. Similar sets share tokens and so tend to
stay together; the number of runs follows from the recall asked for. The
groups found so are then checked on the whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolake.llm.components import components, local_components
from velolake.llm.texts import Texts, chunks, mixed, paired, window_hashes
from velolake.session import new_run_dir

SHINGLE = 5
TOKENS = 64
DEPTH = 3
#: Larger buckets are split further, or in the end compared in parts of this size.
SMALL_BUCKET = 512
#: Share of splits that follow two functions instead of one, so that the branches of similar sets don't die out.
SECOND_BRANCH = 0.25
#: Tokens in common that lead to the check on whole sets; far enough below the threshold not to miss pairs by chance.
SLACK = 0.2
#: Pairs whose tokens are compared at a time.
PAIRS = 1 << 16


def shingle_sets(texts: Texts, words: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every distinct run of words, in order; a shorter text has one run of all its words."""
    starts, ends, of = texts.words()
    hashes = texts.hashes(starts, ends)
    runs = window_hashes(hashes, words)
    whole = of[: len(runs)] == of[words - 1 :][: len(runs)]
    counts = np.bincount(of, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < words))
    begins = np.cumsum(counts) - counts
    few = np.zeros(len(short), np.uint64)
    for i in range(words - 1):
        more = counts[short] > i
        few[more] = paired(few[more], hashes[begins[short[more]] + i])
    of, runs = np.concatenate([of[: len(runs)][whole], short]), np.concatenate([runs[whole], few])
    order = np.lexsort([runs, of])
    of, runs = of[order], runs[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (runs[1:] != runs[:-1])
    return of[new], runs[new]


def runs_needed(recall: float, threshold: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has shared a bucket with at least that probability."""
    together = 1.0
    for _ in range(depth):
        child = threshold * together
        together = (1 - SECOND_BRANCH) * child + SECOND_BRANCH * (1 - (1 - child) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def _signatures(docs: DataFrame) -> DataFrame:
    """Per document a digest of its set and the set's tokens; documents without words are left out."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "text"):
            of, runs = shingle_sets(Texts(rows["text"]))
            present, begins = np.unique(of, return_index=True)
            tokens = np.empty((len(present), TOKENS), "<u4")
            digests = [np.empty(0, np.uint64)] * 2
            if len(present):
                digests = [np.add.reduceat(mixed(runs + np.uint64(i)), begins) for i in (1, 2)]
                low = (runs >> np.uint64(32)).astype(np.uint32)
                for i in range(TOKENS):
                    # Multiplying by an odd number and shifting spreads the hashes anew.
                    again = (low ^ (low >> np.uint32(15))) * np.uint32(2 * int(mixed(np.array([i], np.uint64))[0] % 2**31) + 1)
                    tokens[:, i] = np.minimum.reduceat(again ^ (again >> np.uint32(16)), begins)
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * TOKENS), len(present), [None, pa.py_buffer(tokens)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([rows["doc_id"].take(pa.array(present)), *(pa.array(d.view(np.int64)) for d in digests), packed], ["doc_id", "set_a", "set_b", "tokens"])

    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(signed, "doc_id long, set_a long, set_b long, tokens binary")


def _split(sets: DataFrame, runs: int) -> DataFrame:
    """One row (path, node) for each token that a set is sampled on; ``path`` is what led here."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            node, path = rows["node"].to_numpy(), rows["path"].to_numpy().view(np.uint64)
            tokens = _token_table(rows["tokens"])
            for run in range(runs):
                choice = mixed(path + np.uint64(run))
                for branch in (0, 1):
                    going = np.flatnonzero((choice >> np.uint64(40)).astype(float) < SECOND_BRANCH * 2**24) if branch else np.arange(len(node))
                    function = mixed(choice[going] + np.uint64(branch)) % np.uint64(TOKENS)
                    child = paired(choice[going] + np.uint64(branch), function << np.uint64(32) | tokens[going, function.astype(np.int64)])
                    yield pa.RecordBatch.from_arrays([pa.array(child.view(np.int64)), pa.array(node[going])], ["path", "node"])

    return sets.select("path", "node", "tokens").mapInArrow(split, "path long, node long")


def _token_table(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, TOKENS)


def _in_parts(members: DataFrame, key: str) -> DataFrame:
    """Deals the members of each key, of which there are ``members``, so that all pairs meet in small cells.

    A member of a large key goes to one cell for each part of it.
    """
    parts = F.ceil(F.col("members") / SMALL_BUCKET).cast("int")
    dealt = members.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.withColumn("cell", F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other"))).drop("parts", "other", "members")


def _likely_links(buckets: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that connect all sets of a cell with that share of tokens in common."""
    groups = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 8

    def compared(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("cell", "ascending"), ("node", "ascending")])
        cell, node, tokens = rows["cell"].to_numpy(), rows["node"].to_numpy(), _token_table(rows["tokens"])
        # Each row meets those after it in its cell.
        after = np.searchsorted(cell, cell, "right") - np.arange(len(cell)) - 1
        total = np.cumsum(after)
        links, begin = [], 0
        while begin < len(cell):
            end = max(begin + 1, int(np.searchsorted(total, (total[begin - 1] if begin else 0) + PAIRS, "right")))
            a = np.repeat(np.arange(begin, end), after[begin:end])
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(after[begin:end]) - after[begin:end], after[begin:end])
            alike = (tokens[a] == tokens[b]).mean(1) >= least if len(a) else np.zeros(0, bool)
            links.append((a[alike], b[alike]))
            begin = end
        root = local_components(len(cell), *(np.concatenate(x) for x in zip(*links, strict=True)))
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": node[linked], "b": node[root[linked]]})

    return buckets.withColumn("task", F.pmod("cell", F.lit(groups))).groupBy("task").applyInArrow(compared, "a long, b long")


def _checked_links(members: DataFrame, threshold: float) -> DataFrame:
    """For every set its links to others of its group: a row (node, other, links) for each cell it is in.

    ``links`` counts documents, copies included; ``other`` connects the set to those it is linked to.
    """

    def with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "text"):
            of, runs = shingle_sets(Texts(rows["text"]))
            ends = 8 * np.searchsorted(of, np.arange(rows.num_rows + 1))
            packed = pa.Array.from_buffers(pa.large_binary(), rows.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(runs)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([*(rows[n] for n in ("component", "node", "copies", "members")), packed], ["component", "node", "copies", "members", "runs"])

    def checked(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("cell", "ascending"), ("node", "ascending")])
        cell, node, copies, part = (rows[n].to_numpy() for n in ("cell", "node", "copies", "part"))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["runs"]]
        links, root = np.zeros(len(cell), np.int64), np.arange(len(cell))
        bounds = np.flatnonzero(np.diff(cell, prepend=cell[:1] - 1, append=cell[-1:] + 1))
        for a, b in zip(bounds, bounds[1:], strict=False):
            alike = similar(sets[a:b], threshold)
            if len(np.unique(part[a:b])) > 1:
                alike &= part[a:b, None] != part[None, a:b]
            links[a:b] = alike @ copies[a:b]
            root[a:b] = a + local_components(b - a, *np.nonzero(alike))
        return pa.table({"node": node, "other": node[root], "links": links})

    sets = members.mapInArrow(with_runs, "component long, node long, copies long, members long, runs binary")
    groups = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 8
    return _in_parts(sets, "component").withColumn("task", F.pmod("cell", F.lit(groups))).groupBy("task").applyInArrow(checked, "node long, other long, links long")


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of different sets have a Jaccard similarity of at least the threshold."""
    sizes = np.array([len(s) for s in sets])
    values, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    kept = shared[which]
    owner, column = owner[kept], number[which[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [begin, begin + 4096])
        has = np.zeros((len(sets), min(4096, int(shared.sum()) - begin)), np.float32)
        has[owner[a:b], column[a:b] - begin] = 1
        common += has @ has.T
    alike = common / (sizes[:, None] + sizes - common.astype(float)) >= threshold
    np.fill_diagonal(alike, False)
    return alike


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """For every document its group and its number of links: ``doc_id``, ``class_id``, ``n_links``.

    Documents are linked if the Jaccard similarity of their sets of five-word runs
    reaches the threshold; ``class_id`` is the smallest ``doc_id`` that links lead
    to. Texts of fewer words are linked to equal ones only, and those without words
    to none. Rows that repeat a ``doc_id`` count as copies and get one answer, and
    rows without one have no class and no links.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "near-duplicates")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    signatures = written(_signatures(docs), "signatures")
    of_set = ["set_a", "set_b"]
    sets = written(signatures.groupBy(*of_set).agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.max("tokens").alias("tokens")), "sets")

    tokens = sets.select("node", "tokens")
    here, runs = tokens.withColumn("path", F.lit(0).cast("long")), runs_needed(recall, threshold)
    buckets = []
    for depth in range(1, DEPTH + 1):
        paths = written(_split(here, runs if depth == 1 else 1), f"paths-{depth}")
        sizes = paths.groupBy("path").agg(F.count("*").alias("members")).where("members > 1")
        held = written(paths.join(sizes, "path"), f"buckets-{depth}")
        large = held.where(F.col("members") > SMALL_BUCKET)
        if depth == DEPTH or large.isEmpty():
            buckets.append(held)
            break
        buckets.append(held.where(F.col("members") <= SMALL_BUCKET))
        here = large.join(tokens, "node")
    found = buckets[0]
    for more in buckets[1:]:
        found = found.union(more)
    likely = components(_likely_links(_in_parts(found, "path").join(tokens, "node"), threshold - SLACK))

    groups = written(likely, "groups")
    members = groups.join(groups.groupBy("component").agg(F.count("*").alias("members")), "component").join(sets.select("node", "copies"), "node")
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(members, "node")
    checked = written(_checked_links(texts, threshold), "links")
    classes = components(checked.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = checked.groupBy("node").agg(F.sum("links").alias("links"))

    known = sets.select(*of_set, "node", "copies").join(classes, "node", "left").join(links, "node", "left")
    known = known.select(*of_set, F.coalesce("component", "node").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = signatures.drop("tokens").join(known, of_set).groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
