"""Support for test feeds with manual input and fault injection."""

from datetime import datetime

BASE_TIME = datetime(2024, 1, 2, 9)
