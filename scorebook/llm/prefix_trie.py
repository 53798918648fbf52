"""Build a prefix trie of conversations to find shared leading turns and the tokens saved by deduplicating them.

A node is a distinct prefix of turns, and its members are the conversations that start with that prefix. The node ID is
derived from the sum of 124-bit hashes of its turns and their positions. Sums can be computed across partitions, so no
task has to hold a whole conversation, and texts are read once and then represented by their digests.

Subtree totals are rolled up in depth bands. A node is exploded only to its ancestors within the same band, which bounds
the fan-out by the band height. The totals of the band roots are then finalized bottom-up, one iteration per band, and
propagated to their ancestors in the band above. A single-member node has no branches or savings below it, so only
shared nodes are processed, and the number of iterations depends on the longest shared prefix rather than the longest
conversation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    sha2,
    shiftright,
    size,
    struct,
    substring,
    unhex,
    when,
)

from scorebook.llm import corpus
from scorebook.operators.digests import digest_chunks
from scorebook.operators.frames import with_fields_computed_once
from scorebook.operators.keyed import join_lookup
from scorebook.operators.ordering import running_totals
from scorebook.sources.files import temporary_folder
from scorebook.sources.tables import materialize_to_scratch, staged, write_table

BAND_HEIGHT = 32

_LANE_COLUMNS = [f"lane{number}" for number in range(4)]
_TOTAL_COLUMNS = ("forks", "saved_tokens")
_IDS_PER_CHUNK_BITS = 10


def number_turns(turns: DataFrame) -> DataFrame:
    """Compute each turn's 1-based ``depth``, ``digest`` and ``words`` from ``conv_id``, ``turn``, ``role`` and ``text``.

    A null ``turn`` sorts first, and ties are broken by role and text, with nulls treated as empty strings. Duplicate
    rows count as separate turns. Rows with a null ``conv_id`` are dropped, and other columns are never read.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    text = corpus.text_or_empty()
    key_cols = ["conv_id", "turn"]
    rows = turns.filter(isnotnull("conv_id")).select(
        col("conv_id").cast("long"), "turn", "role", "text"
    )
    with staged(
        rows.groupBy(*key_cols).count().filter(col("count") > 1), "tied-turns"
    ) as duplicate_keys:
        digests = join_lookup(rows, duplicate_keys, key_cols, "left").select(
            *key_cols,
            when(isnotnull("count"), array(role, text)).alias("tie_break"),
            unhex(sha2(concat_ws(":", length(role), role, text), 256))
            .substr(1, 16)
            .alias("digest"),
            size(corpus.words(text)).cast("long").alias("words"),
        )
        with staged(digests, "turn-digests") as staged_digests:
            return running_totals(
                staged_digests, ["turn", "tie_break"], {"depth": lit(1)}, ["conv_id"]
            ).drop("tie_break")


def build_prefix_trie(
    numbered_turns: DataFrame,
    conversations: DataFrame | None = None,
    band_height: int = BAND_HEIGHT,
) -> DataFrame:
    """Return one row per trie node, from :func:`number_turns` output and the ``conv_id`` of any empty ``conversations``.

    A node is keyed by its smallest member, ``conv_id``, and its ``depth``; the root has depth 0 and a null
    ``parent_conv_id``. ``n_convs`` counts its members, ``n_children`` its children, and ``words`` the words in its last
    turn. ``n_leaves`` and ``saved_tokens`` cover its subtree, where each node saves ``words * (n_convs - 1)`` tokens.
    ``ends_sha256`` is the digest of the ascending, comma-separated IDs of the members that end at the node. The result
    is empty if there are no conversations.
    """
    if band_height < 1:
        raise ValueError(f"band_height must be at least 1, not {band_height}")
    path_nodes = materialize_to_scratch(
        _build_node_paths(numbered_turns, conversations), "trie-steps"
    )
    member_aggs = [
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        count_if("is_last").alias("n_ends"),
    ]
    nodes = materialize_to_scratch(
        path_nodes.groupBy("node", "parent", "depth", "words").agg(*member_aggs),
        "trie-nodes",
    )

    n_convs = col("n_convs")
    is_terminal = col("n_ends") > 0
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    node_metrics = {
        "forks": greatest(col("n_children") - 1, lit(0)),
        "saved_tokens": (n_convs - 1) * col("words"),
    }
    shared_nodes = (
        nodes.filter(n_convs > 1)
        .join(child_counts, "node", "left")
        .fillna(0, "n_children")
        .withColumns(node_metrics)
    )
    shared_nodes = materialize_to_scratch(shared_nodes, "shared-nodes")

    subtrees = _aggregate_subtrees(shared_nodes, path_nodes, band_height).withColumn(
        "n_leaves", col("forks") + 1
    )
    shared_stats = (
        shared_nodes.drop(*_TOTAL_COLUMNS)
        .join(subtrees, "node")
        .join(_hash_terminal_members(path_nodes, shared_nodes), "node", "left")
    )
    unshared_stats = nodes.filter(n_convs == 1).withColumns(
        {
            "n_children": (~is_terminal).cast("long"),
            "n_leaves": lit(1),
            "saved_tokens": lit(0),
            "sha256": when(is_terminal, sha2(col("conv_id").cast("string"), 256)),
        }
    )
    parents = shared_nodes.select(
        col("node").alias("parent"), col("conv_id").alias("parent_conv_id")
    )
    return join_lookup(
        shared_stats.unionByName(unshared_stats, allowMissingColumns=True),
        parents,
        ["parent"],
        "left",
    ).select(
        "conv_id",
        "depth",
        when(col("depth") > 0, coalesce("parent_conv_id", "conv_id")).alias(
            "parent_conv_id"
        ),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        coalesce("sha256", sha2(lit(""), 256)).alias("ends_sha256"),
        "words",
    )


def _build_node_paths(
    numbered_turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return each conversation's ``node`` at every depth from 0, with its ``parent`` and an ``is_last`` flag."""
    conv_ids = numbered_turns.filter(col("depth") == 1).select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id").dropna()).distinct()
    positional_hash = struct(
        sha2(concat("digest", col("depth").cast("string").cast("binary")), 256).alias(
            "hash"
        )
    )
    hex_chunks = {
        lane: substring("hash", 8 * i + 1, 8) for i, lane in enumerate(_LANE_COLUMNS)
    }
    lanes = {
        lane: conv(chunk, 16, 10).cast("long") % 2**31
        for lane, chunk in hex_chunks.items()
    }
    hashed = (
        with_fields_computed_once(
            numbered_turns, positional_hash, ["conv_id", "depth", "words"]
        )
        .withColumns(lanes)
        .drop("hash")
    )
    with_roots = hashed.unionByName(conv_ids, allowMissingColumns=True).fillna(0)
    sums = {f"{lane}_sum": col(lane) for lane in _LANE_COLUMNS}

    def to_node_id(lane_sums: list[Column]) -> Column:
        return unhex(md5(concat_ws(",", *lane_sums)))

    with staged(with_roots, "turn-hashes") as staged_hashes:
        prefix_sums = running_totals(
            staged_hashes, ["depth"], sums, ["conv_id"], {"n_steps": lit(1)}
        )
    return prefix_sums.select(
        "conv_id",
        "depth",
        "words",
        to_node_id(list(map(col, sums))).alias("node"),
        when(
            col("depth") > 0,
            to_node_id([col(total) - term for total, term in sums.items()]),
        ).alias("parent"),
        (col("depth") == col("n_steps") - 1).alias("is_last"),
    )


def _aggregate_subtrees(
    shared_nodes: DataFrame, path_nodes: DataFrame, band_height: int
) -> DataFrame:
    """Compute each shared node's subtree totals. A node's ancestors are looked up on its smallest member's path."""
    band = expr(f"depth div {band_height}").alias("band")
    join_keys = ["conv_id", "band"]
    sums = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    nodes = shared_nodes.select("conv_id", band, "depth", "node", *_TOTAL_COLUMNS)
    roots = nodes.filter((col("depth") % band_height == 0) & (col("band") > 0)).drop(
        *_TOTAL_COLUMNS
    )
    parent_band = col("band") - 1

    with temporary_folder(shared_nodes.sparkSession, "bands") as folder:
        required_keys = nodes.select(join_keys).union(
            roots.select("conv_id", parent_band)
        )
        required_nodes = path_nodes.select("conv_id", band, "depth", "node").join(
            required_keys, join_keys, "left_semi"
        )
        path = array_sort(collect_list(struct("depth", "node")))["node"].alias("path")
        paths = write_table(
            required_nodes.groupBy(join_keys).agg(path), f"{folder}/paths"
        )
        ancestors = explode(
            F.slice("path", 1, (col("depth") % band_height + 1).cast("int"))
        ).alias("node")
        exploded = nodes.join(paths, join_keys).select(ancestors, *_TOTAL_COLUMNS)
        in_band_totals = materialize_to_scratch(
            exploded.groupBy("node").agg(*sums), "in-band"
        )
        if not (max_band := roots.agg(F.max("band")).first()[0]):
            return in_band_totals

        # From here on, a root's band and path columns refer to its parent band.
        root_totals = (
            roots.withColumn("band", parent_band)
            .join(paths, join_keys)
            .join(in_band_totals, "node")
        )
        by_band = root_totals.select("node", "path", *_TOTAL_COLUMNS, "band").hint(
            "rebalance", "band"
        )
        root_totals = write_table(by_band, f"{folder}/roots", partition_by="band")
        carry = in_band_totals.limit(0)
        for band_idx in reversed(range(max_band)):
            partials = root_totals.filter(col("band") == band_idx).unionByName(
                carry, allowMissingColumns=True
            )
            totals = partials.groupBy("node").agg(F.max("path").alias("path"), *sums)
            finalized = write_table(totals, f"{folder}/done/band={band_idx}")
            carry = finalized.select(col("path")[0].alias("node"), *_TOTAL_COLUMNS)
        propagated = shared_nodes.sparkSession.read.parquet(f"{folder}/done").select(
            explode("path").alias("node"), *_TOTAL_COLUMNS
        )
        return materialize_to_scratch(
            in_band_totals.union(propagated).groupBy("node").agg(*sums), "subtrees"
        )


def _hash_terminal_members(path_nodes: DataFrame, shared_nodes: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of the IDs of the conversations that end at each shared node.

    The IDs are sorted and serialized in chunks across the cluster. Only the hashing of a node's chunks is sequential.
    """
    terminals = join_lookup(
        path_nodes.filter("is_last").select("node", "conv_id"),
        shared_nodes.select("node"),
        ["node"],
    )
    ordered = terminals.repartitionByRange("node", "conv_id").sortWithinPartitions(
        "node", "conv_id"
    )
    chunk_no = shiftright(monotonically_increasing_id(), _IDS_PER_CHUNK_BITS)
    chunked = materialize_to_scratch(
        ordered.withColumn("chunk_no", chunk_no), "trie-ends"
    )
    content = array_join(
        array_sort(collect_list("conv_id")).cast("array<string>"), ","
    ).alias("content")
    return digest_chunks(
        chunked.groupBy("node", "chunk_no").agg(content), "node", separator=b","
    ).drop("n_bytes")
