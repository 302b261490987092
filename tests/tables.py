"""Where the tests find the service's tables."""

import os


def tables_dir(scale: str) -> str:
    """The folder of one scale of the service's tables under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
