"""Statistical models of delays, notices and weather.

Predictive models use a chronological split: the latest 20% of examples are held out, and the rest are for training.
"""
