"""Domain jobs: commerce lakehouse, flight telemetry, edit trends and sensor change feeds."""
