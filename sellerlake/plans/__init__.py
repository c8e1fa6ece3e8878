"""The subject areas: funnel, settlements, orders, profit and loss, advertising and cards."""
