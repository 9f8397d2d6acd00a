"""Check that archived files are restored and read in small batches."""

from pathlib import Path

from seatloom.sources import archives, workbooks, xml_records


def test_restore_limits_batch_size_for_large_workbooks(spark, tmp_path, monkeypatch):
    def record_batch_sizes(uri, batches):
        (tmp_path / "sizes").write_text(
            " ".join(str(batch.num_rows) for batch in batches)
        )
        return iter(())

    workbooks_df = spark.range(12, numPartitions=1).selectExpr(
        "id AS file_id",
        "timestamp_ntz'2025-01-01' AS received_at",
        "repeat('é', 500000) AS content",
    )
    output_dir = archives.restore_workbooks(workbooks_df, str(tmp_path / "inbox"))
    assert [
        path.read_bytes() == "é".encode() * 500_000
        for path in Path(output_dir).glob("*.xml")
    ] == [True] * 12
    monkeypatch.setattr(archives, "_write_batches", record_batch_sizes)
    archives.restore_workbooks(workbooks_df)
    batch_sizes = [int(size) for size in (tmp_path / "sizes").read_text().split()]
    assert sum(batch_sizes) == 12 and max(batch_sizes) <= 3


def test_read_limits_batch_bytes_for_large_workbook_rows(spark, tmp_path, monkeypatch):
    original_by_split = xml_records.by_split
    input_dir = tmp_path / "inbox"
    original_conf = spark.conf.getAll

    def record_batch_bytes(batch):
        (tmp_path / f"{batch.nbytes}.size").touch()
        return batch

    monkeypatch.setattr(
        xml_records,
        "by_split",
        lambda batches: original_by_split(map(record_batch_bytes, batches)),
    )
    rows_xml = f"<Row><Cell><Data>{'x' * 100_000}</Data></Cell></Row>" * 80
    input_dir.mkdir()
    (input_dir / "1.xml").write_text(
        f'<Workbook xmlns="urn:schemas-microsoft-com:office:spreadsheet">{rows_xml}</Workbook>'
    )
    assert (
        workbooks.workbook_rows(workbooks.read_workbooks(spark, str(input_dir))).count()
        == 80
    )
    assert max(int(path.stem) for path in tmp_path.glob("*.size")) < 2_500_000
    assert spark.conf.getAll == original_conf
