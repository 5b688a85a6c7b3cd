import pyarrow as pa
import pytest

from touchline.llm.batches import borrowed_memory


def test_borrowed_memory_restores_default_pool_on_error_and_keeps_arrays_valid():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(KeyError), borrowed_memory():
        assert pa.default_memory_pool().backend_name == "system"
        numbers = pa.array(range(100_000))
        raise KeyError
    assert pa.default_memory_pool().backend_name == original_backend
    assert numbers.to_pylist() == list(range(100_000))
