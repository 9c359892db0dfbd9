"""The jobs: sensor statistics and quality, loads, order and production reports, machine time, predictions."""
