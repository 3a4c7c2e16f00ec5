"""Build shuffled training shards from raw documents.

spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py <source_dir> <output_dir>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from bourselake.llm import recipe
from bourselake.llm.corpus import read_corpus_table
from bourselake.scratch import materialize
from bourselake.session import build_session

STAGES = [
    ("quality", recipe.keep_good_quality),
    ("near_duplicates", recipe.keep_one_of_each_group),
    ("decontamination", recipe.keep_uncontaminated),
    ("mixing", recipe.mix_to_weights),
    ("sharding", recipe.shuffle_into_shards),
]


def run(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in `source_dir` and return the sharded rows.

    Intermediate results are materialized as Parquet between stages. The final stage writes under `output_dir`.
    """
    *selection_stages, (_, write_shards) = STAGES
    docs_df = read_corpus_table(spark, source_dir, "documents")
    for _, stage in selection_stages:
        docs_df = materialize(stage(spark, docs_df, source_dir))
    return write_shards(spark, docs_df, source_dir, output_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mix and shard a corpus."
    )
    parser.add_argument(
        "source_dir",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="where the folder of shards is created")
    args = parser.parse_args()
    shards_df = run(build_session(), args.source_dir, args.output_dir)
    print(f"{shards_df.count()} documents written to {args.output_dir}/shards")


if __name__ == "__main__":
    main()
