import pytest

from boxledger.llm.__main__ import main
from boxledger.llm.shards import TrainingShards


def test_job_writes_target_files_and_output(spark, sample_dir, tmp_path):
    target = str(tmp_path / "shards")
    output = str(tmp_path / "index")
    main(["training_shards", sample_dir, "--target", target, "--output", output])
    assert (
        spark.read.parquet(output).count()
        == TrainingShards.open(spark, target).n_sequences
        > 0
    )


def test_rejects_target_when_job_does_not_support_it(sample_dir, capsys):
    with pytest.raises(SystemExit):
        main(["url_verdicts", sample_dir, "--target", "anywhere"])
    assert "url_verdicts takes no target" in capsys.readouterr().err
