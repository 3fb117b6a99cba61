from __future__ import annotations

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

import corpus_pipeline
from cardtide.llm import bpe, queries
from cardtide.scratch import materialize, scratch_path, workspace
from tests.comparing import settings
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def write_tables(spark, folder, rows, label_rows):
    docs = documents(spark, rows).withColumns(
        {
            "source": (F.col("doc_id") % 2).cast("string"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    with_clashing_columns(docs).write.parquet(str(folder / "documents.parquet"))
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int").coalesce(1)
    labels.write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = [(n, generate_text(n, 80)) for n in range(100, 200)]
    # The toxic text is synthetic test data.
    toxic = [(n, f"{generate_text(n, 40)} dolt nitwit") for n in range(200, 240)]
    duplicates = [
        (300, f"{generate_text(300, 30)}\n{generate_text(100, 80)}"),
        (301, generate_text(101, 80)),
        (302, generate_text(102, 78)),
    ]
    label_rows = [(n, int(n >= 200)) for n in range(100, 230)]
    folder = write_tables(
        spark,
        tmp_path,
        make_edge_case_rows(3000) + clean + toxic + duplicates,
        label_rows,
    )

    stage_dfs = [queries.read_table(spark, folder)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder), name))
    *doc_dfs, tokens_df = stage_dfs
    raw, non_toxic, line_deduped, doc_deduped, mixed = (
        Counter(map(tuple, df.select("doc_id", "text").collect())) for df in doc_dfs
    )

    assert all(df.dtypes == doc_dfs[0].dtypes for df in doc_dfs)
    assert doc_dfs[-1].where("n_chars != length(text) OR position != 'mine'").isEmpty()
    assert raw - non_toxic == Counter(toxic)
    assert (non_toxic - line_deduped, line_deduped - non_toxic) == (
        Counter(duplicates[:2]),
        {(300, generate_text(300, 30)): 1},
    )
    assert line_deduped - doc_deduped == Counter(
        [duplicates[2], (6, generate_text(6, 40))]
    )
    assert mixed.keys() <= doc_deduped.keys() and max(mixed.values()) == 2
    decoded = bpe.decode(tokens_df, queries.default_rank_file()).collect()
    assert Counter((row.doc_id, row.decoded.decode()) for row in decoded) == mixed


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()


def test_run_preserves_mix_order_and_deletes_intermediate_outputs(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path, [(n, generate_text(n, 30 + n % 90)) for n in range(300)], []
    )
    mixed = corpus_pipeline.mix_sources(
        spark, queries.read_table(spark, folder), folder
    )
    expected_order = [
        (position, row.doc_id) for position, row in enumerate(mixed.collect())
    ]
    small_files_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k"}

    with workspace(spark), settings(spark, small_files_conf):
        result_df = corpus_pipeline.run(spark, folder)
        assert (
            len(list(Path(urlparse(scratch_path(spark, "any")).path).parent.iterdir()))
            == 1
        )
        unmaterialized_df = corpus_pipeline.tokenize(spark, mixed, folder)

        assert len(result_df.inputFiles()) > 1
        assert (
            sorted(result_df.select("position", "doc_id").collect()) == expected_order
        )
        assert (
            sorted(unmaterialized_df.select("position", "doc_id").collect())
            == expected_order
        )
