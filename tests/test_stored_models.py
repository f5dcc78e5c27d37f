"""Stored models belong to the rows they learned from; histories, defaults and file pairs at the edges."""

import pytest
from nodeforge.plans.structures import diff_structures
from nodeforge.sources.tables import SCHEMAS


def test_a_raw_file_without_readable_atoms_is_still_compared(spark, tmp_path):
    atom = "    1ALA     CA    1   0.100   0.200   0.300"
    lines = [("in/a.pdb", 1, "REMARK nothing here"), *(("out/a.gro", i + 1, x) for i, x in enumerate(["title", "1", atom, "1.0 1.0 1.0"]))]
    lines += [("out/b.gro", i, x) for _, i, x in lines[1:]]
    spark.createDataFrame(lines, SCHEMAS["structure_lines"]).write.parquet(str(tmp_path / "structure_lines.parquet"))
    assert [tuple(r) for r in diff_structures(spark, str(tmp_path)).collect()] == [("a", 1, "CA", "added", None)]
