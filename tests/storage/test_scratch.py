from pathlib import Path

from vitrine.scratch import create_scratch_folder, scratch_scope, stage
from vitrine.session import run_concurrently


def test_stage_writes_to_session_checkpoint_dir(spark):
    files = stage(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_scratch_scope_removes_only_its_own_folders(spark):
    def create_folder(purpose):
        return Path(create_scratch_folder(spark, purpose).removeprefix("file:"))

    unscoped = create_folder("outside")
    with scratch_scope():
        scoped = [
            create_folder("direct"),
            *run_concurrently(spark, create_folder, ["in-a-thread"]),
        ]
        assert all(folder.exists() for folder in scoped)
    assert not any(folder.exists() for folder in scoped)
    assert unscoped.exists()
