"""Test incremental reads of rows appended to the master dataset."""

from clicktide.storage.master import MasterDataset
from tests.support import (
    SOAP,
    TEA,
    activities,
    row_multiset,
    multiset_of,
    list_data_files,
)


def test_added_rows_are_read_without_opening_earlier_files(spark, folder, tmp_path):
    master = MasterDataset.from_rows(folder / "master", activities(spark, {}, {}))
    known_file_names = master.file_names()
    existing_files = list_data_files(tmp_path / "master")
    master.append(activities(spark, {}, {"product": SOAP}))
    for file in existing_files:
        # Deliberately corrupt the earlier files so that opening one fails the test.
        (tmp_path / "master" / file).write_bytes(b"not parquet")
    assert row_multiset(master.added_since(known_file_names), "product") == multiset_of(
        (TEA,), (SOAP,)
    )
