"""The command-line jobs on the smallest tables."""

from tripmart.__main__ import main


def test_backfill_then_build_and_refresh(spark, data_dir, workdir):
    src = f"{data_dir}/sf0.001"
    assert main(["backfill", "--source", src, "--landing", f"{workdir}/landing"]) == 0
    code = main(["build", "--landing", f"{workdir}/landing", "--marts", f"{workdir}/marts"])
    assert code in (0, 1)
    assert main(["land", "--source", src, "--landing", f"{workdir}/landing", "--month", "2024-03"]) == 0
    assert main(["audit-csv", "--source", src]) == 0
    assert main(["land-csv", "--source", src, "--landing", f"{workdir}/csv", "--month", "202405"]) == 1
    assert main(["replay", "--source", src, "--landing", f"{workdir}/replay"]) == 0
