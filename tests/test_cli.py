"""The command-line jobs on raw CSV files written from the smallest tables."""

import glob
import os

from tarmac import cli
from tarmac.sources import tables

CSV = {"header": True, "nullValue": "NA", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _csv(df, path, compression=None):
    w = df.coalesce(1).write.mode("overwrite").options(**CSV)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)
    return glob.glob(os.path.join(path, "part-*"))[0]


def test_usage_error_status():
    assert cli.main(["nonsense"]) == 2


def test_score_rejects_a_file_without_a_declared_column(spark, tmp_path):
    import pytest
    from tarmac.sources.contracts import SchemaMismatchError
    (tmp_path / "bad.csv").write_text("Year,Month\n2008,1\n")
    with pytest.raises(SchemaMismatchError, match="TailNum"):
        cli._read(spark, str(tmp_path / "bad.csv"), cli.FLIGHT_SCHEMA)
