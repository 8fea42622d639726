from civicbeat import cli
from tests.helpers import data_dir


def test_list_prints_every_job(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "kpi_arrest_rate" in out and "stream_weather_ingest" in out


def test_job_writes_its_result(spark, scratch_dir):
    target = f"{scratch_dir}/arrest_rate"
    assert cli.main(["kpi_arrest_rate", "--landing", data_dir("sf0.001"), "--output", target]) == 0
    written = spark.read.parquet(target)
    assert written.columns == ["district", "percentage_arrested"] and written.count() > 0
