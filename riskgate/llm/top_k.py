"""Exact top-k inner-product search.

Queries and candidates are hashed into blocks of bounded size. Each pair of blocks is cogrouped in
one task, which indexes both in cover trees and finds each query's local top k. A rank filter then
merges the results. Blocks are assigned by id, not by vector, so duplicate vectors cause no skew.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.numbers import finite
from riskgate.llm.corpus import read_corpus_table
from riskgate.llm.cover_tree import DualTreeSearch
from riskgate.llm.texts import expand_runs
from riskgate.operators.selection import top_per_group
from riskgate.session import materialize

MATCH_COLUMNS = ["query_id", "vec_id", "score"]


def quantize(vector_col: str, scale: int = 1024) -> Column:
    """Quantize each component x to floor(scale * x); null and non-finite components become null."""
    return F.transform(vector_col, lambda x: F.floor(finite(x.cast("double")) * scale))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_values: int = 2**19
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A query never
    matches its own id, and ties go to the lower id. Rows with a null id, vector or component are
    dropped. Duplicate ids keep the lexicographically smallest vector. Short vectors are
    zero-padded, and products that could overflow 64 bits raise an error. A task holds about
    ``block_values`` components of each input. If either input is empty, the result is empty.
    """
    (queries, query_blocks), (candidates, candidate_blocks) = (
        _prepare_vectors(df, block_values) for df in (queries, candidates)
    )

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(query_rows) and len(candidate_rows):
            vectors = _to_matrix(
                pa.concat_tables(
                    [query_rows, candidate_rows], promote_options="default"
                )
            )
            query_ids = query_rows["vec_id"].to_numpy()
            candidate_ids = candidate_rows["vec_id"].to_numpy()
            inputs = (
                vectors[: len(query_rows)],
                query_ids,
                vectors[len(query_rows) :],
                candidate_ids,
            )
            results.extend(DualTreeSearch(*inputs, k).results())
        return pa.table(list(np.hstack(results)), MATCH_COLUMNS)

    matches = (
        _group_by_tile(
            queries, _assign_block(query_blocks), _explode_blocks(candidate_blocks)
        )
        .cogroup(
            _group_by_tile(
                candidates,
                _explode_blocks(query_blocks),
                _assign_block(candidate_blocks),
            )
        )
        .applyInArrow(search_tile, ", ".join(f"{name} long" for name in MATCH_COLUMNS))
    )
    top_matches = top_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner-product matches for every 100th embedding, quantized to 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def _prepare_vectors(df: DataFrame, block_values: int) -> tuple[DataFrame, int]:
    """Return the valid rows, deduplicated by id, and the number of blocks needed to hold them."""
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    valid = typed.where(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    deduplicated = materialize(
        valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    ((num_values,),) = deduplicated.agg(
        F.count("*") * (F.max(F.size("vector")) + 1)
    ).collect()
    return deduplicated, math.ceil((num_values or 1) / block_values)


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.hash("vec_id", F.lit(num_blocks)), F.lit(num_blocks))


def _explode_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _group_by_tile(
    df: DataFrame, query_block: Column, candidate_block: Column
) -> GroupedData:
    tile_cols = query_block.alias("query_block"), candidate_block.alias(
        "candidate_block"
    )
    return df.select("*", *tile_cols).groupBy("query_block", "candidate_block")


def _to_matrix(table: pa.Table) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), lengths.max()), np.int64)
    matrix[expand_runs(lengths)] = pc.list_flatten(table["vector"]).to_numpy()
    return matrix
