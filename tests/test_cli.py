"""The command-line runner lists every job and runs one."""

from ledgerloom import __main__ as cli


def test_list_names_every_job(capsys):
    assert cli.main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(cli.available_jobs())
    assert {"load_warehouse", "customers_per_country", "governed_mart_refresh"} <= listed


def test_runs_a_job(spark, sf0001, capsys):
    assert cli.main(["total_films", sf0001]) == 0
    assert "total_films" in capsys.readouterr().out
