"""Sales, billing and workforce analytics for a contact centre, on Spark."""

from dialtally.settings import DEFAULT_SETTINGS, Settings

__all__ = ["DEFAULT_SETTINGS", "Settings"]
