from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from nextshelf.llm.jobs import SENTENCEPIECE_MODEL_FILE
from nextshelf.llm.segments import resolve_tokenizer_path
from tests.llm.samples import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def data_folder(docs_df, tmp_path):
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_applies_every_stage_and_skips_completed_stages_on_rerun(
    spark, tmp_path, out, monkeypatch
):
    clean_texts = {100 + i: generate_text(i, 80) for i in range(60)}
    rows = [
        (doc_id, f"{text}\nAll the same footer") for doc_id, text in clean_texts.items()
    ]
    words = clean_texts[100].split()
    rewrapped = "\n".join(" ".join(words[i : i + 10]) for i in range(0, 80, 10))
    rows += [
        (200, clean_texts[101]),
        (201, rewrapped),
        (202, generate_text("loud", 80).upper()),
        *edge_case_rows(),
    ]
    data_dir = data_folder(
        with_conflicting_columns(create_documents_df(spark, rows)), tmp_path
    )
    encoded = corpus_pipeline.run(spark, data_dir, str(out)).collect()

    stage_dfs = [
        spark.read.parquet(str(out / name)) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == corpus_pipeline.COLUMNS for df in stage_dfs)
    filtered, line_deduped, doc_deduped, mixed = (df.collect() for df in stage_dfs)
    filtered_ids, line_deduped_ids, doc_deduped_ids = (
        {row.doc_id for row in stage_rows}
        for stage_rows in (filtered, line_deduped, doc_deduped)
    )
    assert filtered_ids == {*clean_texts, 200, 201, None, 6, 10, 2**63 - 1}
    assert filtered_ids - line_deduped_ids == {200, 2**63 - 1}
    assert [row.doc_id for row in line_deduped if "footer" in row.text] == [100]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert line_deduped_ids - doc_deduped_ids == {201} and len(set(doc_deduped)) == len(
        doc_deduped
    )
    assert set(mixed) < set(doc_deduped)

    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )
    assert Counter(
        (row.doc_id, tuple(row.token_ids), row.lossless) for row in encoded
    ) == Counter((row.doc_id, tuple(tokenizer.encode(row.text)), True) for row in mixed)

    def fail_if_called(*_):
        pytest.fail("a finished stage ran again")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(n, fail_if_called) for n, _ in corpus_pipeline.STAGES],
    )
    assert corpus_pipeline.run(spark, data_dir, str(out)).count() == len(encoded)


def test_empty_table(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, data_folder(create_documents_df(spark, []), tmp_path)
        ).collect()
        == []
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[1:]).values())
def test_downstream_stages_handle_edge_case_rows(spark, stage):
    result = stage(
        spark,
        with_conflicting_columns(create_documents_df(spark, edge_case_rows())),
        "",
    ).collect()
    assert result and Counter(row.doc_id for row in result) <= Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
