"""``DataFrame -> DataFrame`` building blocks of the risk jobs."""
