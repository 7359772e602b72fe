from factorfold.cli import main

main()
