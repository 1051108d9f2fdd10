import pytest

from nextshelf.llm import blocking


@pytest.fixture
def travelled(monkeypatch):
    """Record the input row count of each ``_compare_tiles`` call."""
    original_compare_tiles = blocking._compare_tiles
    row_counts = []

    def compare_tiles_spy(df, compare):
        row_counts.append(df.count())
        return original_compare_tiles(df, compare)

    monkeypatch.setattr(blocking, "_compare_tiles", compare_tiles_spy)
    return row_counts
