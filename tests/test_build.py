import csv
import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardmart import cli
from cardmart.incremental.live_fact import upsert_fact
from cardmart.incremental.refresh import refresh_customer_value
from cardmart.model.analysis import build_monthly_trend_table
from cardmart.model.star import FACT_TABLE, STAR_TABLES, StarSchema
from cardmart.plans import inputs
from cardmart.plans.build import (
    STAGES,
    Build,
    MissingPrerequisiteError,
    rebuild_from_files,
)
from cardmart.plans.export import export_star, write_export, write_kpi_report
from cardmart.plans.inputs import BuildInputs
from cardmart.plans.stages import build_fact, store_fact, build_staging
from cardmart.plans.warehouse import Warehouse
from cardmart.quality.keys import DuplicateKeyError, dimensions_by_key
from cardmart.quality.unreadable import unreadable_values
from cardmart.reports.fraud import fraud_by_channel
from cardmart.reports.overview import kpi_overview
from cardmart.reports.segments import segment_drill_through, segment_growth
from cardmart.rules import SENSITIVE_COLUMNS
from cardmart.sources.tables import VersionedTable
from tests.awkward import CSV_LINE_CASES, LINES
from tests.faults import SimulatedCrash, CrashingWarehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_latest_report,
    count_records_read,
    write_extract,
)


def write_raw_files(data_dir, raw_dir):
    """Convert a Parquet extract to the five raw source files without using Spark."""

    def read_rows(table):
        return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()

    csv_files = {
        "raw_transactions": inputs.TRANSACTIONS_CSV,
        "raw_users": inputs.USERS_CSV,
        "raw_cards": inputs.CARDS_CSV,
    }
    for table, filename in csv_files.items():
        with open(raw_dir / filename, "w", newline="") as file:
            writer = csv.DictWriter(file, sorted(read_rows(table)[0]))
            writer.writeheader()
            writer.writerows(read_rows(table))
    codes = {row["mcc_code"]: row["mcc_description"] for row in read_rows("mcc_codes")}
    (raw_dir / inputs.MCC_JSON).write_text(json.dumps(codes, indent=2))
    label_rows = sorted(read_rows("fraud_labels"), key=lambda row: row["entry_no"])
    json_members = ", ".join(
        f'"{row["transaction_id"]}": {json.dumps(row["label"])}' for row in label_rows
    )
    (raw_dir / inputs.LABELS_JSON).write_text(f'{{"target": {{{json_members}}}}}')
    return str(raw_dir)


@pytest.fixture(scope="module")
def built(spark, small_dir, tmp_path_factory):
    """Build a warehouse from raw files and return it with the build's totals, keyed by table name."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    totals = rebuild_from_files(
        spark, write_raw_files(small_dir, tmp_path_factory.mktemp("raw")), root
    ).collect()
    return Warehouse(spark, root), {row.table_name: row for row in totals}


def test_build_from_raw_files_matches_star_schema_from_extract(spark, small_dir, built):
    warehouse, totals = built
    exported = warehouse.exported_star()
    expected = StarSchema(spark, small_dir)
    for name in STAR_TABLES:
        assert exported.table(name).dtypes == expected.table(name).dtypes
        # CSV does not distinguish empty strings from nulls.
        assert_same_rows(
            exported.table(name).collect(),
            expected.table(name).replace("", None).collect(),
        )
    assert (
        len(
            {
                totals[name].value_total
                for name in (FACT_TABLE, "customer_value", "monthly_trend")
            }
        )
        == 1
    )


def test_failed_checks_are_reported_without_stopping_the_build(built):
    checks = {
        check["name"]: check["passed"]
        for check in read_latest_report(built[0].root, "fact")["checks"]
    }
    assert checks == {"fan_out": True, "label_coverage": True, "foreign_keys": False}


def test_stored_files_exclude_sensitive_columns(built):
    parquet_files = list(Path(built[0].root).rglob("*.parquet"))
    assert parquet_files
    assert not {
        name for path in parquet_files for name in pq.read_schema(path).names
    } & set(SENSITIVE_COLUMNS)


@pytest.mark.parametrize(
    "report", [fraud_by_channel, kpi_overview, segment_drill_through, segment_growth]
)
def test_reports_run_on_the_export(spark, small_dir, built, report):
    assert_matches_sql(report(spark, built[0].layer("export")), report, small_dir)


def write_minimal_extract(folder, ids):
    dimension_tables = {"raw_users": [{"id": 1}], "raw_cards": [{"id": 1}]}
    return write_extract(
        folder,
        raw_transactions=[{"id": n, "client_id": n, "amount": "$5"} for n in ids],
        **dimension_tables,
    )


@pytest.mark.parametrize("from_files", [False, True])
def test_second_export_replaces_first_for_all_readers(spark, tmp_path, from_files):
    root = str(tmp_path / "warehouse")
    database = f"cards_{from_files}"
    for ids in ([1, 2, 3], [7, 8]):
        extract_dir = write_minimal_extract(tmp_path / f"extract{len(ids)}", ids)
        if from_files:
            rebuild_from_files(
                spark, write_raw_files(extract_dir, Path(extract_dir)), root
            )
        else:
            export_star(spark, extract_dir, root)
        if not spark.catalog.databaseExists(database):
            assert cli.main(["publish", root, database]) == 0
        for name in (FACT_TABLE, "customer_value"):
            assert (
                sorted(pq.read_table(f"{root}/export/{name}")["client_id"].to_pylist())
                == ids
            )
            for df in (
                spark.read.parquet(f"{root}/export/{name}"),
                spark.table(f"{database}.{name}"),
            ):
                assert sorted(row.client_id for row in df.collect()) == ids
    assert {
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    } == set(STAR_TABLES)
    (archived_export,) = Path(root, "former_exports").iterdir()
    assert pq.read_table(archived_export / FACT_TABLE).num_rows == 3


def test_row_count_mismatch_fails_check_in_any_layer(spark, tmp_path):
    sources = BuildInputs.from_extract(
        spark, write_minimal_extract(tmp_path / "extract", [1, 2])
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    expected = {
        "transactions": 2,
        "dim_card": 5,
        FACT_TABLE: 2,
        "customer_value": 3,
        "monthly_trend": 1,
    }
    checks = [
        check
        for stage_checks in Build(warehouse, sources, expected=expected)
        .run("analysis")
        .values()
        for check in stage_checks
    ]
    assert {
        c.subject: (c.figures["row_count"], c.passed)
        for c in checks
        if c.name == "expected_count"
    } == {
        "transactions": (2, True),
        "dim_card": (1, False),
        FACT_TABLE: (2, True),
        "customer_value": (2, False),
        "monthly_trend": (1, True),
    }
    with pytest.raises(ValueError, match="dim_cards"):
        Build(warehouse, sources, expected={"dim_cards": 1})


def test_stages_csv_sources_with_per_file_multiline_option(spark, settings, tmp_path):
    extract_dir = write_extract(
        tmp_path,
        raw_transactions=[
            {"id": n, "amount": "N/A" if n == 0 else "$2"} for n in range(500)
        ],
        raw_users=[{"id": 1, "gender": "two\nlines"}],
        raw_cards=[{"id": 1}],
    )
    write_raw_files(extract_dir, tmp_path)
    (tmp_path / inputs.MCC_CSV).write_text(
        'mcc_code,mcc_description\n5812,"Inns, Diners"\n'
    )
    (tmp_path / inputs.LABELS_CSV).write_text("transaction_id,is_fraud\n1,1\n2,0\n")
    settings("spark.sql.files.maxPartitionBytes", "4000")
    sources = BuildInputs.from_csv_files(
        spark, extract_dir, multiline=[inputs.USERS_CSV]
    )
    assert (
        sources.transactions.selectExpr("spark_partition_id()").distinct().count() > 1
    )

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    metrics = {
        check.subject: check.figures for check in build_staging(warehouse, sources)
    }
    assert metrics["transactions"] == {
        "row_count": 500,
        "expected": 500,
        "money_total": 998,
        "column_count": 11,
    }
    staged_tables = {
        name: pq.read_table(table.locations()[0])
        for name, table in warehouse.tables("staging").items()
    }
    assert all(
        table.num_columns == metrics[name]["column_count"]
        for name, table in staged_tables.items()
    )
    assert staged_tables["users"]["gender"].to_pylist() == ["two\nlines"]
    assert staged_tables["fraud_labels"].to_pydict() == {
        "transaction_id": [1, 2],
        "is_fraud": [True, False],
    }


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (kpi_overview, 1),
        (segment_drill_through, 1),
        (build_fact, 2),
        (export_star, 3),
        (rebuild_from_files, 7),
    ],
)
def test_transaction_scan_count(spark, tmp_path, job, scans):
    """Counts include scans of stored copies: the export reads its fact table back once, and again for the analysis tables."""
    num_rows = 100_000
    transactions = [{"id": n, "client_id": 1, "amount": "$5"} for n in range(num_rows)]
    extract_dir = write_extract(
        tmp_path,
        raw_transactions=transactions,
        raw_users=[{"id": 1}],
        raw_cards=[{"id": 1}],
    )
    job_args = (
        [write_raw_files(extract_dir, tmp_path), str(tmp_path / "out")]
        if job is rebuild_from_files
        else [extract_dir]
    )
    assert (
        count_records_read(spark, lambda: job(spark, *job_args).first()) // num_rows
        == scans
    )


def test_ingest_command_handles_malformed_csv(spark, tmp_path):
    (tmp_path / "export.csv").write_text("\r\n".join(LINES) + "\r\n")
    assert (
        cli.main(["ingest", str(tmp_path / "export.csv"), str(tmp_path / "out")]) == 0
    )
    rejected_df = (
        VersionedTable(spark, str(tmp_path / "out" / "rejected_lines"))
        .read()
        .drop("line_id")
    )
    assert_same_rows(
        rejected_df.collect(),
        [("export.csv", text, reason) for text, reason in CSV_LINE_CASES if reason],
    )
    counts = read_latest_report(tmp_path / "out", "ingest_transactions_csv")
    assert (counts["accepted"], counts["skipped"]) == (
        sum(reason is None for _, reason in CSV_LINE_CASES),
        2,
    )


def test_resume_after_failed_rebuild_does_not_reuse_stale_tables(
    spark, small_dir, built
):
    warehouse = built[0]
    sources = BuildInputs.from_extract(spark, small_dir)
    fact_table = warehouse.table("model", FACT_TABLE)
    previous_locations = fact_table.locations()
    with pytest.raises(SimulatedCrash):
        Build(CrashingWarehouse(spark, warehouse.root, FACT_TABLE), sources).run()
    assert fact_table.locations() == previous_locations

    resumed_build = Build(warehouse, sources, resume=True)
    with pytest.raises(MissingPrerequisiteError, match="fact"):
        resumed_build.run_stage("analysis")
    assert list(resumed_build.run()) == list(STAGES)[2:]
    assert fact_table.locations() != previous_locations
    assert Build(warehouse, sources, resume=True).run() == {}


def test_merge_command_upserts_feeds_into_existing_model(spark, small_dir, built):
    warehouse = built[0]
    feed_args = [
        f"--{feed}-feed={small_dir}/{feed}_feed.parquet"
        for feed in ("transaction", "user")
    ]
    assert (
        cli.main(
            ["merge", warehouse.root, f"--snapshot={date(2019, 11, 30)}", *feed_args]
        )
        == 0
    )
    exported = warehouse.exported_star()
    assert_matches_sql(
        warehouse.table("model", FACT_TABLE).read(), upsert_fact, small_dir
    )
    assert_matches_sql(exported.customer_value, refresh_customer_value, small_dir)
    assert_same_rows(
        exported.monthly_trend.collect(),
        build_monthly_trend_table(exported.transactions).collect(),
    )


def test_staging_reconciles_source_counts_and_quarantines_unparseable_values(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    checks = build_staging(
        warehouse, BuildInputs.from_extract(spark, awkward_dir), expected={"users": 1}
    )
    assert {check.subject for check in checks if not check.passed} == {
        "users",
        "staging",
    }
    assert_matches_sql(
        warehouse.table("quarantine", "unreadable_values").read(),
        unreadable_values,
        awkward_dir,
    )


def test_strict_mode_fails_only_on_unparseable_values(
    spark, awkward_dir, empty_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(Exception, match="Unreadable value in raw_transactions"):
        build_staging(
            warehouse, BuildInputs.from_extract(spark, awkward_dir), strict=True
        )
    assert not warehouse.table("staging", "transactions").exists()
    assert unreadable_values(spark, empty_dir, strict=True).isEmpty()


def test_duplicate_fraud_labels_fail_fan_out_check(spark, awkward_dir, tmp_path):
    star = StarSchema(spark, awkward_dir)
    duplicate_labels_df = spark.sql(
        "SELECT 1L AS transaction_id, explode(array(true, false)) AS is_fraud"
    )
    checks = store_fact(
        Warehouse(spark, str(tmp_path)),
        star.transactions,
        duplicate_labels_df,
        dimensions_by_key(star),
    )
    assert not next(check for check in checks if check.name == "fan_out").passed


def test_report_rejects_duplicate_dimension_key_and_export_rejects_sensitive_column(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    star = StarSchema(spark, awkward_dir)
    star.dim_mcc = star.dim_mcc.union(star.dim_mcc.limit(1))
    write_export(warehouse, star)
    with pytest.raises(DuplicateKeyError, match="dim_mcc"):
        write_kpi_report(warehouse)
    # The CVV is a dummy test value.
    star.dim_card = star.dim_card.selectExpr("*", "'000' AS cvv")
    with pytest.raises(ValueError, match="cvv"):
        write_export(warehouse, star)


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert "customer_value" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "measure",
                awkward_dir,
                "--measures",
                "txn_count",
                "--by",
                "channel",
                "--where",
                "year=2018",
            ]
        )
        == 0
    )
    assert "Online" in capsys.readouterr().out
    assert (
        cli.main(["run", "dim_mcc", awkward_dir, "--save", str(tmp_path / "out")]) == 0
    )
    assert pq.read_table(tmp_path / "out").num_rows == 24


def test_cli_passes_parameters_to_job(spark, awkward_dir, tmp_path):
    backtest_args = [
        "run",
        "velocity_rule_backtest",
        awkward_dir,
        "--save",
        str(tmp_path / "out"),
    ]
    with pytest.raises(SystemExit, match="It takes: limits"):
        cli.main([*backtest_args, "--set", "limit=4"])
    assert cli.main([*backtest_args, "--set", "limits=4,10"]) == 0
    assert set(pq.read_table(tmp_path / "out")["max_per_hour"].to_pylist()) == {4, 10}


def test_build_computes_time_based_values_as_of_snapshot_date(spark, tmp_path):
    extract_dir = write_extract(
        tmp_path / "extract",
        raw_transactions=[
            {"id": 1, "date": datetime(2020, 12, 21), "client_id": 1, "amount": "$5"}
        ],
        raw_cards=[{"id": 1, "acct_open_date": "01/2019"}],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert (
        cli.main(
            [
                "build",
                extract_dir,
                warehouse.root,
                "--format=parquet",
                "--snapshot=2020-12-31",
            ]
        )
        == 0
    )
    star = warehouse.exported_star()
    assert star.dim_date.agg({"date_key": "max"}).first()[0] == date(2020, 12, 31)
    assert (
        star.customer_value.first().recency_days,
        star.dim_card.first().account_tenure_years,
    ) == (10, 2.0)
