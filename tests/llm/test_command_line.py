"""Test that the CLI writes its output and never overwrites an existing result."""

from __future__ import annotations

import pytest

from foresift.llm.__main__ import main
from tests.support import sample_folder


@pytest.mark.parametrize(
    ("command", "column"), [("exact-duplicates", "keep_id"), ("shards", "slot")]
)
def test_command_writes_one_row_per_document_and_refuses_to_overwrite(
    spark, tmp_path, command, column
):
    args = [command, sample_folder("sf0.001"), f"{tmp_path}/out"]
    main(args)
    assert spark.read.parquet(f"{tmp_path}/out").dropna(subset=[column]).count() == 200
    with pytest.raises(FileExistsError):
        main(args)
