"""Tests for the side outputs and rerun behaviour of the ingestion and encoding jobs."""

import json
from collections import Counter
from datetime import timedelta

import pytest

from nextshelf.plans import ingest, matrices
from nextshelf.sources import json_exports
from nextshelf.statements import sql_statements
from tests.helpers import (
    assert_same_rows,
    read_ratings,
    read_report,
    sorted_rows,
    settings,
    sql,
    stopped_at,
    stored,
    write_tables,
)
from tests.odd_tables import FIRST_DAY, HEADER, edge_case_tables


def test_csv_import_skips_exactly_one_header_per_file(spark, tmp_path):
    # The malformed fields are synthetic test data.
    (tmp_path / "a.csv").write_text(f'{HEADER}\r\n1,"2",1,+5,1\r\n\r\n{HEADER}\r\n')
    (tmp_path / "b.csv").write_text("9,9,9,9,9\n8589934592,x,1,4.0\n")
    assert_same_rows(
        ingest.import_interactions(spark, tmp_path),
        [(1, 2, 1, 5, 1), (None,) * 5, (2**33, None, 1, None, None)],
    )


def test_partitioned_archive_loads_all_lines(spark, tmp_path):
    lines = spark.range(1, 201, numPartitions=5).selectExpr(
        "1L AS file_id", "id AS line_no", "concat(id, ',1,1,1,1') AS line_text"
    )
    lines.write.parquet(str(tmp_path / "interaction_lines.parquet"))
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 7}):
        loaded = ingest.load_interaction_csv(spark, tmp_path)
    assert_same_rows(loaded, [(user, 1, 1, 1, 1) for user in range(2, 201)])


def test_every_data_line_is_accepted_or_quarantined(spark, odd_dir, out):
    rejected = sorted_rows(ingest.quarantine_interaction_lines(spark, odd_dir, out))
    data_lines = [
        line for line in edge_case_tables()["interaction_lines"] if line[1] != 1
    ]
    accepted = stored(out / "accepted")
    assert len(accepted) + len(rejected) == len(data_lines)
    assert (1, -2, 1, 5, 1) in accepted
    counts = Counter((file_id, reason) for file_id, _, reason, _ in rejected)
    assert_same_rows(
        stored(out / "counts"), [(*key, count) for key, count in counts.items()]
    )


def test_malformed_factor_files_and_entries_are_quarantined_with_reasons(
    spark, odd_dir, out
):
    loaded = ingest.load_factor_files(spark, odd_dir, out)
    assert_same_rows(loaded, sql(odd_dir, sql_statements()["load_factor_files"]))
    assert Counter(reason for (reason,) in stored(out / "quarantine", "reason")) == {
        "empty_file": 1,
        "invalid_json": 3,
        "not_an_array": 2,
        "not_a_pair": 5,
        "bad_book_id": 5,
        "bad_vector": 9,
    }


def test_malformed_genre_files_are_quarantined_with_reasons(spark, odd_dir, out):
    loaded = ingest.load_genre_files(spark, odd_dir, out)
    assert_same_rows(loaded, sql(odd_dir, sql_statements()["load_genre_files"]))
    assert Counter(reason for (reason,) in stored(out / "quarantine", "reason")) == {
        "empty_file": 1,
        "invalid_json": 2,
        "not_an_object": 1,
        "not_a_list": 2,
        "bad_book_id": 6,
    }


def test_file_exceeding_variant_size_limit_loads_atomically(spark):
    num_entries = 70_000
    vector = json.dumps([0.1234567890123] * 200, separators=(",", ":"))
    body = f"array_join(transform(sequence(1, {num_entries} + id), i -> '[' || i || ',{vector}]'), ',')"
    files = spark.range(2).selectExpr(
        "id AS file_id",
        "'' AS file_name",
        f"concat('[', {body}, if(id = 0, ']', '')) AS body",
    )
    assert num_entries * len(vector) > 2**27
    parsed = json_exports.parse_factor_files(files.coalesce(1), size=200)
    counts = parsed.groupBy("file_id", "reason").count()
    assert_same_rows(counts, [(0, None, num_entries), (1, "invalid_json", 1)])


def test_invalid_entry_does_not_drop_valid_entries(spark, tmp_path, out):
    # The malformed files are synthetic test data.
    vector = json.dumps([0.5] * 20)
    bodies = {
        -5: f'[[1,{vector}],{{"a":1,"a":2}},"[3,{vector}]",["4",{vector}],[2,{vector}]]',
        2**40: f'[[1,{vector}],"\\x"]',
        7: f"[[1,{vector}]],[2]",
        8: f"[[1,{vector}],NaN]",
    }
    genres = [(1, '{"a\\":": [1, "2", {"b": 3, "b": 4}, 5.0], "c": "[6]", "d": [7]}')]
    data_dir = write_tables(tmp_path, factor_files=bodies.items(), genre_files=genres)
    loaded = ingest.load_factor_files(spark, data_dir, out)
    assert_same_rows(loaded.drop("features"), [(-5, 1, 1), (-5, 5, 2)])
    assert set(stored(out / "quarantine", "file_name")) == {
        (f"{key}.json",) for key in bodies
    }
    assert_same_rows(
        ingest.load_genre_files(spark, data_dir), [('a":', 1, 1, 1), ("d", 7, 1, 1)]
    )


def test_rerun_detects_modified_file_of_same_size(spark, tmp_path, out):
    file = tmp_path / "a.csv"
    file.write_text(f"{HEADER}\n1,2,1,5,1\n")
    ingest.import_interactions(spark, file, out)
    file.write_text(f"{HEADER}\n7,8,1,3,1\n")
    with pytest.raises(ValueError, match="was started with"):
        ingest.import_interactions(spark, file, out)


def test_late_event_in_subsequent_run_does_not_undo_delete(spark, tmp_path, out):
    def merge_event(event_id, day, is_removed):
        timestamp = FIRST_DAY + timedelta(days=day)
        events = [(event_id, timestamp, timestamp, 1, 2, 1, day, 1, is_removed)]
        tables = {"interactions": [(1, 2, 0, 0, 0)], "shelf_events": events}
        data_dir = write_tables(tmp_path / str(event_id), **tables)
        return sorted_rows(
            ingest.merge_shelf_events(spark, data_dir, out).drop("origin")
        )

    assert (
        merge_event(1, day=3, is_removed=1) == merge_event(2, day=1, is_removed=0) == []
    )
    assert (
        merge_event(3, day=5, is_removed=0)
        == merge_event(4, day=4, is_removed=1)
        == [(1, 2, 1, 5, 1)]
    )


def test_export_is_lossless_and_idempotent(spark, tmp_path, out, monkeypatch):
    monkeypatch.setattr(json_exports, "ENTRIES_PER_FILE", 10)
    extremes = (905, [1e-45, 3.4e38, -1e-10, 1 / 3, 16_777_217.0] * 4)
    data_dir = write_tables(
        tmp_path, book_factors=[*edge_case_tables()["book_factors"], extremes]
    )
    ingest.export_book_factors(spark, data_dir, out)
    rows = sorted_rows(ingest.export_book_factors(spark, data_dir, out))
    assert [row[:2] for row in rows] == stored(f"{data_dir}/book_factors.parquet")

    files = list((out / "book_factors_json").glob("part-*"))
    entries = [
        (book, tuple(vector), file.name, entry_no)
        for file in files
        for entry_no, (book, vector) in enumerate(json.loads(file.read_text()), 1)
    ]
    assert len(files) > 4
    assert_same_rows(entries, rows)


def test_repeated_or_failed_merge_leaves_table_unchanged(spark, odd_dir, out):
    merged = sorted_rows(ingest.merge_shelf_events(spark, odd_dir, out))
    null_key_query = """SELECT DISTINCT event_id FROM shelf_events
        WHERE user_id IS NULL OR book_id IS NULL"""
    assert_same_rows(
        stored(out / "quarantine", "event_id"), sql(odd_dir, null_key_query)
    )

    with stopped_at("interactions/0000000001-full"):
        ingest.merge_shelf_events(spark, odd_dir, out)
    assert stored(out / "interactions") == merged
    rerun_df = ingest.merge_shelf_events(spark, odd_dir, out)
    assert_same_rows(rerun_df.drop("origin"), [row[:5] for row in merged])


def test_id_codes_are_stable_across_runs(spark, tmp_path, out):
    def encode_users(name, *held_out):
        train = [(10, 1, 5), (2, 1, 5), (3, None, 1)]
        data_dir = write_tables(
            tmp_path / name, train_ratings=train, val_ratings=held_out
        )
        codes_df = matrices.id_code_tables(spark, data_dir, out).filter("kind = 'user'")
        return sorted(sorted_rows(codes_df.select("code", "original_value")))

    assert (
        encode_users("first", (7, 1, 5))
        == encode_users("same", (7, 1, 5))
        == [(0, 2), (1, 10), (2, 7)]
    )
    assert encode_users("later", (1, 1, 5)) == [(0, 2), (1, 10), (2, 7), (3, 1)]


def test_matrices_decode_to_original_ratings(spark, tight_limits, odd_dir, out):
    matrices.build_rating_matrices(spark, odd_dir, out, raw_ratings=True)
    decoded = matrices.decode_cells(spark, out / "matrices" / "split=train", out)
    rating_sums = Counter()
    for user, book, rating in read_ratings(odd_dir, "train"):
        rating_sums[user, book] += rating
    assert_same_rows(
        decoded.select("user_id", "book_id", "cell_value"),
        [(*pair, total) for pair, total in rating_sums.items()],
    )
    users, books = map(set, zip(*rating_sums))
    assert read_report(out)["shape"] == {"n_users": len(users), "n_books": len(books)}
    assert stored(out / "set_aside") == [
        ("test", 901, 2, 1, "unseen_user"),
        ("val", 2, 2, 9, "unseen_rating"),
        ("val", 901, 1, 5, "unseen_user"),
    ]


def test_strict_encoding_rejects_unseen_users(spark, odd_dir, out):
    with pytest.raises(ValueError, match="unseen_user"):
        matrices.build_rating_matrices(spark, odd_dir, out, strict=True)
    assert not (out / "matrices").exists()
