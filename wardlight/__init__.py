"""Quality checks, readmission risk scores and care alerts for hospital discharges, on Spark."""

__version__ = "0.1.0"
