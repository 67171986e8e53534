"""Test the CLI against a directory of synthetic CSV and JSON files."""

import pyarrow.parquet as pq
import pytest

from coverledger.cli import main
from coverledger.jobs import JOBS
from coverledger.sources.store import Store
from tests.support import make_arrow_table, read_export, rows_of

FILES = {
    "plans_raw.csv": """company_ein,plan_type,carrier_name,start_date,end_date
01-0000001,Health,Alder,2022-01-01,2022-01-31
01-0000001,Health,Birch,2022-03-01,2022-12-31
""",
    "claims_raw.csv": """claim_id,company_ein,service_date,amount,claim_type
1,01-0000001,2022-01-10,100,Health
2,01-0000001,2022-05-10,450.5,Health
""",
    "employees_raw.csv": """person_id,full_name,title,email,company_ein,start_date,notes
1,Ana,,ana@firm.example,,2022-02-01,
2,Bo,Clerk,bo-at-firm,01-0000001,2022-02-30,"a, b"
""",
    "expected_counts.csv": "company_ein,expected\n01-0000001,3\n",
    "company_lookup.json": '{"firm.example": "01-0000001"}',
    "reply.json": '{"sample_response": {"industry": "Tea", "revenue": "1M", "headcount": "3"}}',
}


@pytest.fixture
def data_dir(spark, tmp_path):
    for name, content in FILES.items():
        (tmp_path / name).write_text(content)
    return str(tmp_path)


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert {line[0] for line in lines if line[-1].endswith(".")} == set(JOBS)


def test_full_run_end_to_end_from_files(spark, data_dir, capsys):
    output_dir = f"{data_dir}/out"
    response_path = f"{data_dir}/reply.json"
    main(
        [
            "run",
            "benefits_full_run",
            data_dir,
            "--output-dir",
            output_dir,
            "--fixed-reply",
            response_path,
        ]
    )

    def read_lines(name):
        return sorted(
            ",".join(row) for row in read_export(f"{output_dir}/{name}.csv")[1]
        )

    assert read_lines("sql_gaps") == ["01-0000001,2022-02-01,2022-02-28,28,Alder,Birch"]
    assert read_lines("sql_spikes") == [
        "01-0000001,2022-02-10,2022-05-10,100.0,450.5,3.505"
    ]
    assert read_lines("sql_roster") == ["01-0000001,3,1,66.67,High"]
    assert read_lines("validation_errors") == [
        "1,email,Invalid email",
        "1,start_date,Invalid date",
    ]
    clean_df = Store(spark, output_dir).read("clean_data")
    actual = rows_of(clean_df.select("row_id", "title", "company_ein", "industry"))
    assert actual == [(row_id, "Clerk", "01-0000001", "Tea") for row_id in (0, 1)]

    main(["show", output_dir])
    assert "2022-05-10 00:00:00" in capsys.readouterr().out
    main(["show", output_dir, "clean_data"])
    assert "non_null_count" in capsys.readouterr().out
    main(["show", f"{output_dir}/sql_roster.csv"])
    assert "double" in capsys.readouterr().out


def test_options_are_derived_from_job_signature(data_dir):
    options = [
        "--as-of",
        "2022-01-25",
        "--within-days",
        "10",
        "--save-as",
        f"{data_dir}/due.csv",
    ]
    main(["run", "expiring_coverage", data_dir, *options])
    expected = ["01-0000001", "Health", "2022-01-31", "7", "2022-03-01", "1"]
    assert read_export(f"{data_dir}/due.csv")[1] == [expected]


def test_sql_command_queries_strict_run_output(data_dir, capsys):
    output_dir = f"{data_dir}/out"
    response_path = f"{data_dir}/reply.json"
    main(
        [
            "run",
            "employee_etl",
            data_dir,
            "--output-dir",
            output_dir,
            "--fixed-reply",
            response_path,
            "--strict",
        ]
    )
    main(["sql", output_dir, "SELECT collect_list(full_name) FROM clean_data"])
    assert "[Ana]" in capsys.readouterr().out


def test_watch_processes_existing_inbox_files(store, tmp_path):
    (tmp_path / "inbox").mkdir()
    claims = make_arrow_table("claims_new_feed", [{"claim_id": 1}, {"claim_id": 1}])
    pq.write_table(claims, tmp_path / "inbox" / "first.parquet")
    main(
        [
            "watch",
            "dedupe_claims",
            "--inbox",
            f"{tmp_path}/inbox",
            "--output-dir",
            store.root,
        ]
    )
    assert store.read("distinct_claims").count() == 1


def test_watch_ingests_csv_files(store, tmp_path):
    (tmp_path / "inbox").mkdir()
    options = ["--csv", "--inbox", f"{tmp_path}/inbox", "--output-dir", store.root]
    for name, extra_lines in [("first.csv", ""), ("second.csv", "3,,,,\n4,,,$5,\n")]:
        (tmp_path / "inbox" / name).write_text(FILES["claims_raw.csv"] + extra_lines)
        main(["watch", "dedupe_claims", *options])
    assert rows_of(store.read("distinct_claims").select("claim_id")) == [
        (1,),
        (2,),
        (3,),
    ]
