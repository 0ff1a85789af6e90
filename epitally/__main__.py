from epitally.jobs import main

main()
