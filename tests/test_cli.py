import os
import tempfile

from loanlens.__main__ import main
from tests.support import data_dir


def test_run_writes_the_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "report")
    assert main(["run", "portfolio_risk_report", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_job", "--tables", data_dir("sf0.001")]) == 2
