"""Maps cut into files of bounded size.  All features are made up for the tests."""

from __future__ import annotations

import glob
import json
import os
import random
from panelspark.sources.map_files import read_map_files, write_map_files


def feature(i, points):
    line = [[j, i] for j in range(points)]
    return json.dumps({"type": "Feature", "id": i, "properties": {"NAME": f"Land, {i}"}, "geometry": {"type": "Polygon", "coordinates": [line]}})


def test_every_file_is_valid_bounded_and_in_order(spark, tmp_path):
    rng = random.Random(3)
    rows = [(layer, i, feature(i, rng.choice([0, 1, 5, 30, 400]))) for layer in ("land a", "b") for i in range(300)]
    table = spark.createDataFrame(rows, "layer string, place long, json string")
    write_map_files(table, str(tmp_path / "maps"), most_bytes=2000, block=16)
    for layer in ("land a", "b"):
        given = [json.loads(text) for name, _, text in rows if name == layer]
        found, numbers = [], sorted(int(p.rsplit("=", 1)[1]) for p in glob.glob(f"{tmp_path}/maps/_shard={layer}/file=*"))
        assert numbers == list(range(len(numbers)))
        for number in numbers:
            (path,) = glob.glob(f"{tmp_path}/maps/_shard={layer}/file={number}/part-*")
            with open(path, encoding="utf-8") as file:
                part = json.load(file)["features"]
            assert os.path.getsize(path) <= 2000 or len(part) == 1
            found += part
        assert found == given
        assert len(numbers) <= 2 + 6 * sum(len(t) for name, _, t in rows if name == layer) / 2000
    assert read_map_files(spark, str(tmp_path / "maps")).where("feature is not null").count() == 600
