"""Additional sales reports: period rollups, channel mix, cash-basis revenue and anomaly detection."""
