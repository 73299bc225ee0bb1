"""Tests for how unpacked feed records are staged during a daily load."""

import gzip
from pathlib import Path

from railstar.schemas import LOCATION_TYPE, SCHEDULE_TYPE
from railstar.sources.feed import unpack
from tests.support import assert_rows


def test_unpack_writes_one_compressed_file_per_record_type(zone):
    # Synthetic feed lines that alternate between two record types.
    record_types = [LOCATION_TYPE, SCHEDULE_TYPE]
    lines = "".join(f'{{"{record_types[n % 2]}":{{"n":{n}}}}}\n' for n in range(6))
    path = "2025/03/03/00/05/rail_data.gz"
    Path(zone.root, path).parent.mkdir(parents=True)
    Path(zone.root, path).write_bytes(gzip.compress(lines.encode()))
    with unpack(zone, [path]) as feed:
        assert [Path(file).suffixes[-2] for file in feed.members.inputFiles()] == [
            ".zstd"
        ] * 2
        for offset, record_type in enumerate(record_types):
            expected = [(f'{{"n":{n}}}',) for n in range(offset, 6, 2)]
            assert_rows(feed.records(record_type).select("content"), expected)
