"""Test ingestion of API responses and lab files. The malformed payloads and files are synthetic."""

import json
import os
from datetime import date, datetime

import pytest

from tests.support import AS_OF
from wardlake.session import create_local_dataframe
from wardlake.sources import lab_files

PAYLOAD_SCHEMA = "payload_id bigint, fetched_at timestamp_ntz, body string"
FILE_SCHEMA = "file_path string, modified_at timestamp_ntz, content string"
EARLIER = datetime(2026, 3, 14, 9)


def test_parses_all_records_from_large_file(spark):
    content = "test_id,result\n" + "".join(
        f'{n + 1},"high,\n{"x" * 80}"\n' for n in range(50_000)
    )
    files_df = create_local_dataframe(
        spark, [("lab_results_2026-03-14.csv", AS_OF, content)], FILE_SCHEMA
    ).repartition(1)
    assert (
        lab_files.parse_file_records(lab_files.validate_files(files_df))
        .where("test_id = record_no")
        .count()
        == 50_000
    )
