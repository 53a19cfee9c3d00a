import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    generate_random_text,
    table,
    write_tables,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(11)
    clean_texts = [generate_random_text(rng, 90) for _ in range(30)]
    benchmark_text = generate_random_text(rng, 15)
    clean_texts.append(f"{generate_random_text(rng, 4000)} {benchmark_text}")
    bad_texts = [
        None,
        "",
        "12 !!",
        clean_texts[0],
        f"{clean_texts[1]} w1",
        f"{generate_random_text(rng, 40)} {benchmark_text}",
    ]
    rows = [
        (n, text, "en", ["a", "b", None][n % 3])
        for n, text in enumerate(clean_texts + bad_texts)
    ]
    rows += [
        rows[5],
        (None, generate_random_text(rng, 9), None, "a"),
        (99, "совсем другой язык", None, "a"),
    ]
    data_dir = write_tables(
        tmp_path,
        documents=(DOCUMENTS, rows),
        benchmark=(BENCHMARK, [(1, benchmark_text)]),
    )

    docs, ids_by_stage = table(spark, DOCUMENTS, rows), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = pq.read_table(tmp_path / name)["doc_id"].to_pylist()

    assert set(ids_by_stage["language_id"]) == {*range(31), 34, 35, 36}
    assert set(ids_by_stage["near_duplicates"]) == {*range(31), 36}
    assert set(ids_by_stage["decontamination"]) == set(range(31))
    assert set(Counter(ids_by_stage["source_mixing"]).values()) == {1, 2}
    assert [row.doc_id for row in docs.orderBy("start").collect()] == ids_by_stage[
        "source_mixing"
    ]


def test_handles_empty_corpus(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=(DOCUMENTS, []), benchmark=(BENCHMARK, [])
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
