"""Machine learning on trip data: costs, transport modes, segments, topics, persons and anomalies."""
