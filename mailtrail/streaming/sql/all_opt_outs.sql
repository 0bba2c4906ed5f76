-- uses: new_opt_outs
SELECT *, false AS is_new FROM unsubscribes UNION ALL SELECT *, true FROM new_opt_outs
