"""Ball-by-ball cricket analytics and insurance premium models on PySpark."""

__version__ = "0.1.0"
