"""End-to-end CLI tests that run commands in sequence, as an operator would."""

from datetime import date

import pytest

from rollbook.cli import main
from rollbook.jobs import JOBS, LIVE_VIEWS
from tests.support import by_hand
from tests.support.results import row_multiset, collect_tuples
from tests.support.rows import (
    append_parquet_file,
    make_timestamp,
    envelope,
    make_message,
    profile,
    read_rows,
    uuid,
)

pytestmark = pytest.mark.usefixtures("spark")

RULE_ARGS = "--as-of 2024-01-31 --hash-cost 32"


def rollbook(command):
    main(command.split())


def write_api_responses(data_dir, *response_ids):
    responses = [
        {
            "response_id": n,
            "fetched_at": make_timestamp(days=n),
            "body": {"results": [profile(n % 2)]},
        }
        for n in response_ids
    ]
    return append_parquet_file(data_dir, "api_responses", responses)


def test_pipeline_runs_end_to_end(tmp_path, capsys):
    topic, profiles, documents = (
        tmp_path / name for name in ("topic", "profiles", "documents")
    )
    store_args = f"--profiles {profiles} --documents {documents}"
    for response_ids in ([0, 1], [2]):
        responses_path = write_api_responses(tmp_path, *response_ids)
        rollbook(
            f"publish --source {responses_path} --topic {topic} --checkpoint {tmp_path}/sent"
        )
        rollbook(
            f"ingest --source {topic} {store_args} --checkpoint {tmp_path}/read {RULE_ARGS}"
        )

    rollbook(f"dashboard --documents {documents} --output {tmp_path}/reports")
    assert read_rows(tmp_path / "reports/email_domain.parquet") == [
        {"email_domaine": "mail.example", "count": 3, "share": 1.0}
    ]

    rollbook(f"compact --profiles {profiles}")
    assert len(capsys.readouterr().out.split()) == 2

    rollbook(f"snapshot --source {topic} {store_args} --output {tmp_path}/tables")
    profiles_by_id = {
        row["id"]: row for row in read_rows(tmp_path / "tables/stored_profiles.parquet")
    }
    assert set(profiles_by_id) == {uuid(0), uuid(1)}
    assert by_hand.parse_hash_parameters(profiles_by_id[uuid(0)]["phone"])["cost"] == 32

    path_args = f"--tables {tmp_path}/tables --output {tmp_path}/kept"
    rollbook(f"run expire_old_documents {path_args} --set months=1")
    monthly_counts = read_rows(tmp_path / "kept/expire_old_documents.parquet")
    assert sum(month["kept"] for month in monthly_counts) == 3


def test_ingest_creates_catalog_table_and_recovers_existing_rows(spark, tmp_path):
    topic = tmp_path / "profile_messages.parquet"
    table = "catalog://shop/users"
    for number in (1, 2):
        # Simulate a restart: without a metastore, a new process has no catalog entry for the table.
        spark.sql("DROP VIEW IF EXISTS shop.users")
        spark.sql("DROP TABLE IF EXISTS shop.users_versions")
        append_parquet_file(
            tmp_path,
            "profile_messages",
            [make_message(envelope(profile(number)), number)],
        )
        rollbook(
            f"ingest --source {topic} --profiles {table} --checkpoint {tmp_path}/read {RULE_ARGS}"
        )
    assert collect_tuples(spark.table("shop.users"), "id") == [(uuid(1),), (uuid(2),)]


def test_backfill_processes_only_requested_date_range(tmp_path):
    rollbook(
        f"publish --source {write_api_responses(tmp_path, 0, 1, 2)} --topic {tmp_path}/topic"
    )
    date_args = "--first-day 2024-01-11 --last-day 2024-01-11"
    rollbook(
        f"backfill --source {tmp_path}/topic --output {tmp_path} {date_args} {RULE_ARGS}"
    )
    records = read_rows(tmp_path / "clean_profiles.parquet")
    assert row_multiset(records, "msg_offset", "msg_date") == {
        (1, str(date(2024, 1, 11))): 1
    }


def test_show_exports_live_view_written_by_follow(tmp_path, odd_dir):
    view_args = f"reject-rate --source {odd_dir}/profile_messages.parquet --output {tmp_path} {RULE_ARGS}"
    rollbook(f"follow {view_args}")
    rollbook(f"show {view_args} --export {tmp_path}")
    windows = read_rows(tmp_path / "reject-rate.parquet")
    messages = read_rows(odd_dir / "profile_messages.parquet")
    assert sum(window["messages"] for window in windows) == 4 * len(messages)


@pytest.mark.parametrize("view", LIVE_VIEWS)
def test_live_view_is_empty_before_first_run(tmp_path, odd_dir, view, capsys):
    tables = {
        "source": "profile_messages",
        "profiles": "stored_profiles",
        "requests": "privacy_requests",
    }
    input_args = " ".join(
        f"--{option} {odd_dir}/{name}.parquet" for option, name in tables.items()
    )
    rollbook(f"show {view} {input_args} --output {tmp_path}")
    assert (
        sum(line.startswith("|") for line in capsys.readouterr().out.splitlines()) == 1
    )


def test_jobs_command_lists_all_jobs_with_summaries(capsys):
    rollbook("jobs")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_jobs_command_describes_job_and_parameters(capsys):
    rollbook("jobs k_anonymous_release")
    description = capsys.readouterr().out
    assert "anonymous_release" in description and description.endswith("--set k=5\n")


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("ingest --source in --checkpoint saved", "name a store"),
        ("backfill --source in --output out --hash-cost 1000", "power of two"),
        (
            "run age_pyramid --tables in --set width=3",
            "unexpected keyword argument 'width'",
        ),
        ("run age_pyramid --tables in --set width", "not of the form NAME=VALUE"),
        (
            "dashboard --documents mongodb://node/shop --output out",
            "/database/collection",
        ),
        ("snapshot --output out", "name what to copy"),
    ],
)
def test_invalid_arguments_fail_fast_with_error_message(command, complaint, capsys):
    with pytest.raises(SystemExit):
        rollbook(command)
    assert complaint in capsys.readouterr().err
