FROM ${daily_mart}
