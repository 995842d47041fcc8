from starloom.__main__ import main


def test_refresh_command_loads_and_reruns(spark, sf001, tmp_root, capsys):
    args = ["refresh", "--source-dir", sf001, "--warehouse", f"{tmp_root}/wh"]
    assert main(args) == 0
    first = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in first] == [str(i) for i in range(1, 9)]
    assert main(args) == 0
    second = capsys.readouterr().out.splitlines()
    assert [line.split()[2] for line in second] == ["0"] * 8
