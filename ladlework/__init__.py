"""PySpark analytics for a meal-kit service: delivery, menu, site activity and orders."""

__version__ = "0.1.0"
