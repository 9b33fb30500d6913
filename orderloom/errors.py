"""Error handling for failed data consistency checks."""


class ConsistencyError(RuntimeError):
    """Raised when rows are missing, duplicated or fail validation before publishing."""


def expect_equal(description: str, actual: int, expected: int) -> None:
    """Raise ``ConsistencyError`` if the actual count differs from the expected count."""
    if actual != expected:
        raise ConsistencyError(f"{description}: found {actual}, expected {expected}")
