"""Job folders live under the session's checkpoint folder."""

from wharf.catalog.layout import default_layout
from wharf.workspace import checkpoint_root, fresh_workspace, workspace


def test_folders_sit_under_the_checkpoint_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    assert workspace(spark, "staging").startswith(root.rstrip("/") + "/")
    layout = default_layout(spark, "demo")
    assert layout.staging_dir.startswith(root.rstrip("/")) and layout.warehouse_dir.startswith(root.rstrip("/"))


def test_fresh_folders_are_never_reused(spark):
    assert len({fresh_workspace(spark, "runs") for _ in range(20)}) == 20
