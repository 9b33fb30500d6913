"""Tests that task input is chunked by size and task code does not need this package installed on executors."""

import io
import pickle

import numpy as np
import pytest
from pyspark import cloudpickle

from orderloom.llm import tasks
from orderloom.llm.components import spanning_links
from orderloom.llm.decontamination import PassageIndex
from orderloom.llm.kneser_ney import SortedHashArrays
from orderloom.llm.language_id import LanguageFilters
from orderloom.llm.simhash import PopcountGrids
from orderloom.llm.vocabulary import Vocabulary


class PackageRejectingUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith(
            "orderloom"
        ), f"{module}.{name} would have to be installed"
        return super().find_class(module, name)


@pytest.mark.parametrize(
    "shipped",
    [
        LanguageFilters,
        PassageIndex,
        PopcountGrids,
        SortedHashArrays,
        Vocabulary,
        spanning_links,
    ],
)
def test_task_dependencies_are_pickled_by_value(shipped):
    PackageRejectingUnpickler(io.BytesIO(cloudpickle.dumps(shipped))).load()


def test_chunks_respect_size_limit_except_for_oversized_items():
    sizes = np.array([2, 3, 0, 9, 1, 4, 1])
    assert [sizes[chunk].tolist() for chunk in tasks.chunk_by_size(sizes, 5)] == [
        [2, 3, 0],
        [9],
        [1, 4],
        [1],
    ]


def test_broadcast_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_BROADCAST_BYTES", 100)
    with pytest.raises(ValueError, match="too large"):
        tasks.broadcast_model(spark, bytes(200))
