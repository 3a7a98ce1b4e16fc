"""Slices of text columns leave little memory behind in a process that goes on."""

import os

import numpy as np
import pyarrow as pa

from streamtally.llm.words import slices


def resident():
    with open("/proc/self/statm") as sizes:
        return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")


def test_free_memory_is_given_back():
    blocks = [np.ones(12_000) for _ in range(2_000)]
    last, full = blocks[-1], resident()  # as long as the last block is in use, the C library keeps those before it
    del blocks
    assert len(list(slices(pa.record_batch([["a text"]], ["body"]), "body"))) == 1
    assert full - resident() > 100_000_000 and last.all()
