"""Business cycle jobs: early warning signals, cycle dating and peer economy analysis."""
