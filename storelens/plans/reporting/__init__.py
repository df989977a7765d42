"""Jobs that build weekly KPIs, friction evidence, alerts and documents from the warehouse."""
