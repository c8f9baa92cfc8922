-- Final void spike alerts equal the void rise rule over every consecutive pair of days.
${void_spike_history}
