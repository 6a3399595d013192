"""Models trained on windows or backtest trials across all symbols."""
