"""Models trained on the sync logs to schedule requests, size budgets and detect anomalous tills."""
