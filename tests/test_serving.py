"""Request serving and report files: statuses, one headed CSV per key, newest rows first."""

import csv
import glob
import os


def test_files_move_together(spark, warehouse):
    warehouse.write_text(f"{warehouse.root}/a", "first")
    warehouse.write_text(f"{warehouse.root}/b", "second")
    warehouse.move_all((f"{warehouse.root}/{name}", f"{warehouse.root}/new {name}") for name in "ab")
    assert [os.path.basename(f) for f in warehouse.files(f"{warehouse.root}/*")] == ["new a", "new b"]
